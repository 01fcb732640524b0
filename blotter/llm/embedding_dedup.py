"""Near-duplicate embeddings by cosine similarity within cells of a spherical k-means clustering."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.llm.runtime import checkpointed
from blotter.sources.tables import read_table

MIN_COSINE = 0.9

# Vectors that a cell should hold, and the most cells there are.
CELL_VECTORS = 8192
MAX_CELLS = 4096

# The most sampled vectors per cell that the centres are fitted on.
FIT_VECTORS = 40

# Vectors per side that one task compares, and those per side of one cosine product.
BLOCK = 8192
PRODUCT = 1024

# What rounding may add to a difference of cosines.
ROUNDING = 1e-6


def spherical_k_means(vectors: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit vectors that are the centres of ``cells`` groups of unit vectors."""
    centres = vectors[np.linspace(0, len(vectors) - 1, cells).astype(int)]
    for _ in range(rounds):
        nearest = np.concatenate([(vectors[k:k + PRODUCT] @ centres.T).argmax(1)
                                  for k in range(0, len(vectors), PRODUCT)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-300), centres)
    return centres


def unit_rows(lists: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of length one, in double precision, filled up with zeros to ``width`` components."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    values = np.zeros((len(lists), width))
    values[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def linked_groups(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and each column reaches over the true cells of ``near``."""
    rows, columns = np.nonzero(near)
    left, right = left.copy(), right.copy()
    while True:
        before = left.copy(), right.copy()
        np.minimum.at(left, rows, right[columns])
        np.minimum.at(right, columns, left[rows])
        if np.array_equal(before[0], left) and np.array_equal(before[1], right):
            return left, right


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """The different usable embeddings with the smallest ``vec_id`` and the number of rows that have each.

    Usable are vectors of finite numbers, not all zero.
    """
    usable = vectors.select("vec_id", "embedding").where(
        "vec_id IS NOT NULL AND size(embedding) > 0 AND exists(embedding, x -> x <> 0) "
        "AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")
    return usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))


def fitting_sample(distinct: DataFrame, n: int, size: int) -> DataFrame:
    """At most ``size`` of ``n`` vectors, chosen by a hash of their ids."""
    order = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    # Twice as many pass the filter, so that hardly ever fewer than ``size`` are left to sort.
    return (distinct.where(order < F.lit(min(1.0, 2 * size / max(n, 1)) * (1 << 30)))
            .orderBy(order, "id").limit(size).select("embedding"))


def in_cells(distinct: DataFrame, cell_vectors: int, min_cosine: float) -> DataFrame:
    """Each vector with its own cell (``home``) and all in which it is compared (``cells``).

    Let u be at home in cell a and v in cell b, at a cosine of at least
    ``min_cosine``.  As v is no closer to centre a than to b, u is closer to a by
    at most sqrt(1 - min_cosine^2) times the distance of the centres.  So u
    meets v if it visits each cell within that bound.  One of the two has to
    travel: vectors visit only cells of a lower number than their own.
    """
    n, width = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    cells = min(MAX_CELLS, max(1, math.ceil(n / cell_vectors)))
    sample = fitting_sample(distinct, n, cells * FIT_VECTORS).toArrow()["embedding"].combine_chunks()
    centres = spherical_k_means(unit_rows(sample, width), min(cells, len(sample))) if len(sample) else np.zeros((0, 1))
    shared = distinct.sparkSession.sparkContext.broadcast(centres)

    reach = math.sqrt(1 - min_cosine ** 2)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = shared.value
        for batch in batches:
            for first in range(0, batch.num_rows, PRODUCT):
                part = batch.slice(first, PRODUCT)
                units = unit_rows(part.column("embedding"), width)
                closeness = units @ centres.T
                home = closeness.argmax(1)
                apart = np.sqrt(np.maximum(2 - 2 * centres[home] @ centres.T, 0))
                visited = closeness.max(1, keepdims=True) - closeness <= reach * apart + ROUNDING
                rows, cells = np.nonzero(visited & (np.arange(len(centres)) <= home[:, None]))
                cuts = pa.array(np.searchsorted(rows, np.arange(len(units) + 1)), pa.int32())
                yield pa.record_batch(
                    [pa.array(home, pa.int32()), pa.ListArray.from_arrays(cuts, pa.array(cells, pa.int32())),
                     part.column("id"), part.column("copies"), part.column("embedding").value_lengths(),
                     pa.array([row.tobytes() for row in units], pa.binary())],
                    ["home", "cells", "id", "copies", "length", "unit"])

    return distinct.mapInArrow(of_batches, "home int, cells array<int>, id long, copies long, length int, unit binary")


def compared(placed: DataFrame, min_cosine: float) -> DataFrame:
    """Compare the home vectors of each cell with all vectors in it, block by block.

    Returns ``id``, ``n`` (rows linked to it in this block) and ``other`` (the
    smallest id of its group in this block) for the vectors with a link.
    Two vectors at home in a cell meet twice, and each time the link counts for
    one of them.  A visitor meets a home vector once, and it counts for both.
    """
    placed = placed.withColumn("cell", F.explode("cells")).withColumn("home", F.col("home") == F.col("cell"))
    sizes = F.broadcast(placed.groupBy("cell").agg(
        F.ceil(F.sum(F.col("home").cast("int")) / BLOCK).cast("int").alias("own_blocks"),
        F.ceil(F.count("*") / BLOCK).cast("int").alias("all_blocks")))
    block = F.xxhash64("id")
    sided = placed.join(sizes, "cell").where("own_blocks > 0")
    own = (sided.where("home").withColumn("own", F.pmod(block, F.col("own_blocks")))
           .withColumn("all", F.explode(F.sequence(F.lit(0), F.col("all_blocks") - 1))).withColumn("left", F.lit(True)))
    others = (sided.withColumn("all", F.pmod(block, F.col("all_blocks")))
              .withColumn("own", F.explode(F.sequence(F.lit(0), F.col("own_blocks") - 1))).withColumn("left", F.lit(False)))
    columns = ["cell", F.col("own").cast("int"), F.col("all").cast("int"), "left", "home", "id", "copies", "length", "unit"]

    def of_block(rows: pd.DataFrame) -> pd.DataFrame:
        sides = []
        for side in (rows[rows["left"]], rows[~rows["left"]]):
            parts = (side.iloc[k:k + PRODUCT] for k in range(0, len(side), PRODUCT))
            sides.append([(np.frombuffer(b"".join(part["unit"]), np.float64).reshape(len(part), -1),
                           *(part[name].to_numpy() for name in ("id", "copies", "home", "length"))) for part in parts])
        found = [np.zeros((3, 0), np.int64)]
        for (a, left, own_copies, _, size), (b, right, copies, at_home, other_size) in itertools.product(*sides):
            near = a @ b.T >= min_cosine
            if not near.any():
                continue
            near &= (left[:, None] != right) & (size[:, None] == other_size)
            low, high = linked_groups(near, left, right)
            linked, met = near.any(1), near.any(0)
            found.append(np.stack([np.concatenate([left[linked], right[met]]),
                                   np.concatenate([(near @ copies)[linked], np.where(at_home, 0, own_copies @ near)[met]]),
                                   np.concatenate([low[linked], high[met]])]))
        return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["id", "n", "other"])

    return own.select(*columns).unionByName(others.select(*columns)).groupBy("cell", "own", "all").applyInPandas(
        of_block, "id long, n long, other long")


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE, cell_vectors: int = CELL_VECTORS) -> DataFrame:
    """Link the vectors whose cosine is at least ``min_cosine`` and group them.

    Returns a row per row of ``vectors``: ``vec_id``, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest ``vec_id`` reachable over
    links) and ``kept``, true for the row that stands for its group.  Rows
    whose vector is null, zero or has null or non-finite components, and rows
    without a ``vec_id``, link with nothing.  Only vectors of the same length link.

    Vectors are compared within cells around centres fitted on a sample; all
    are placed.  No link is lost between cells, because a vector visits each
    cell that can hold one of its links.  The clearer the clusters, the fewer
    these are; vectors without any clusters are all compared with each other.
    Equal vectors are compared once.  ``min_cosine`` is from 0 to 1.
    """
    if not 0 <= min_cosine <= 1:
        raise ValueError("the smallest cosine must be from 0 to 1")
    distinct = checkpointed(distinct_vectors(vectors))
    found = checkpointed(compared(checkpointed(in_cells(distinct, cell_vectors, min_cosine)), min_cosine))
    groups = connected_components(found.select("id", "other"))
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    known = (distinct.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select(F.col("embedding").alias("vector"), "copies", "n", F.coalesce("component", "id").alias("component")))
    usable = F.when(F.col("vec_id").isNotNull(), F.col("embedding"))
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id", "embedding").join(known, usable == F.col("vector"), "left").select(
        "vec_id", F.coalesce(F.coalesce("n", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near duplicates among all embeddings of a folder."""
    return near_duplicates(read_table(spark, folder, "embeddings"))
