"""Exact search for the vectors with the highest inner products, by tiled matrix products.

Queries are dealt out in tiles and candidates in shards.  A task multiplies one
tile by one shard and keeps a top list for each query; the lists of the shards
are then merged in a tree.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.whole_vectors import largest, packed, unpacked, usable
from blotter.sources.tables import read_table

# The most queries of a tile and candidates of a shard, and the fewest candidates worth a shard of their own.
TILE = 16_384
SHARD = 131_072
SMALL_SHARD = 2_048

# Queries and candidates of one matrix product.
PRODUCT = (512, 8_192)

# Top lists that one task merges.
FAN_IN = 8

LISTS = "tile int, shard int, query_id long, rank int, vec_id long, score long"


def selected(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest scores of each row; of equal ones the first columns."""
    width = scores.shape[1]
    if width <= k:
        return np.nonzero(np.ones_like(scores, bool))
    least = np.partition(scores, width - k, axis=1)[:, width - k, None]
    above, equal = scores > least, scores == least
    room = k - above.sum(1, keepdims=True)
    return np.nonzero(above | (equal & (equal.cumsum(1) <= room)))


def ranked(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best rows of each query with their ranks: highest score first, then smallest id."""
    order = np.lexsort((vec, -score, query))
    query, vec, score = query[order], vec[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query) + 1
    kept = rank <= k
    return query[kept], rank[kept].astype(np.int32), vec[kept], score[kept]


def side(rows: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors; of rows that share an id, the one with the least bytes."""
    rows = rows.sort_by([("vec_id", "ascending"), ("whole", "ascending")])
    ids = rows["vec_id"].to_numpy()
    first = np.append(True, ids[1:] != ids[:-1])[:len(ids)]
    vectors = unpacked(rows["whole"], length)[first]
    # Products below 2^53 are exact in floating point, which is faster.
    small = length * int(np.abs(vectors).max(initial=0)) * largest(length) < 1 << 53
    return ids[first], vectors.astype(np.float64 if small else np.int64)


def tile_lists(rows: pa.Table, length: int, k: int) -> tuple[np.ndarray, ...]:
    """The best candidates of a shard for each query of a tile."""
    queries, asked = side(rows.filter(rows["asks"]), length)
    ids, vectors = side(rows.filter(pa.compute.invert(rows["asks"])), length)
    found = [(queries[:0],) * 3]
    for q in range(0, len(queries), PRODUCT[0]):
        own, parts = queries[q:q + PRODUCT[0]], []
        for c in range(0, len(ids), PRODUCT[1]):
            others = ids[c:c + PRODUCT[1]]
            scores = asked[q:q + PRODUCT[0]] @ vectors[c:c + PRODUCT[1]].T
            place = np.searchsorted(others, own)
            itself = np.flatnonzero(others[np.minimum(place, len(others) - 1)] == own)
            lowest = -np.inf if scores.dtype == np.float64 else np.iinfo(np.int64).min
            scores[itself, place[itself]] = lowest
            left, right = selected(scores, k)
            real = scores[left, right] != lowest
            left, right = left[real], right[real]
            parts.append((own[left], others[right], scores[left, right].astype(np.int64)))
        if parts:
            query, _, vec, score = ranked(*(np.concatenate(column) for column in zip(*parts)), k)
            found.append((query, vec, score))
    return ranked(*(np.concatenate(column) for column in zip(*found)), k)


def as_lists(tile: int, shard: int, columns: tuple[np.ndarray, ...]) -> pa.Table:
    place = [pa.array(np.full(len(columns[0]), number, np.int32)) for number in (tile, shard)]
    return pa.table([*place, *map(pa.array, columns)], ["tile", "shard", "query_id", "rank", "vec_id", "score"])


def top_matches(queries: DataFrame, candidates: DataFrame, k: int, scale: int) -> DataFrame:
    """The ``k`` candidates with the highest inner products for each query, all if there are fewer.

    Both tables have ``vec_id`` and ``embedding``; a component x counts as
    floor(``scale`` * x), so scores are exact.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; of equal scores the smaller ``vec_id``
    comes first.  A query is no match of its own id.

    Vectors that are null or hold null or non-finite components, and rows
    without an id, take no part.  Shorter vectors count as filled up with
    zeros.  Rows that share an id count once.  Components so large that a score
    would not fit in 64 bits count as the largest that does.  Other columns are ignored.
    """
    columns = ["vec_id", "embedding"]
    both = usable(queries.select(*columns, F.lit(True).alias("asks")).unionByName(
        candidates.select(*columns, F.lit(False).alias("asks")))).where("vec_id IS NOT NULL")
    known = both.agg(F.count_if("asks").alias("queries"), F.count_if(~F.col("asks")).alias("candidates"),
                     F.max(F.size("embedding")).alias("length")).first()
    length = known.length or 0
    cores = candidates.sparkSession.sparkContext.defaultParallelism
    tiles = max(1, math.ceil(known.queries / TILE))
    shards = max(1, math.ceil(known.candidates / SHARD), min(2 * cores, known.candidates // SMALL_SHARD))

    def dealt(parts: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def every(parts: int):
        return F.sequence(F.lit(0), F.lit(parts - 1))

    # A query goes to every shard, a candidate to every tile.
    rows = (packed(both, length, scale)
            .withColumn("tile", F.explode(F.when(F.col("asks"), F.array(dealt(tiles))).otherwise(every(tiles))))
            .withColumn("shard", F.explode(F.when(F.col("asks"), every(shards)).otherwise(F.array(dealt(shards))))))

    def compared(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        return as_lists(key[0].as_py(), key[1].as_py(), tile_lists(group, length, k))

    def merged(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        lists = (group[name].to_numpy() for name in ("query_id", "vec_id", "score"))
        return as_lists(key[0].as_py(), key[1].as_py(), ranked(*lists, k))

    lists = rows.groupBy("tile", "shard").applyInArrow(compared, LISTS)
    while shards > 1:
        shards = math.ceil(shards / FAN_IN)
        lists = (lists.withColumn("shard", F.floor(F.col("shard") / FAN_IN).cast("int"))
                 .groupBy("tile", "shard").applyInArrow(merged, LISTS))
    return lists.select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches, among all embeddings of a folder, of each whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return top_matches(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20, scale=64)
