"""Compression of embeddings to one code per part, the number of the nearest entry in that part's codebook.

The nearest entry is found by slicing and intersecting.  The coordinates of a
codebook are sorted in each dimension, with a bit mask of the entries before
each place.  Two masks give the entries within a radius in one dimension, and
the intersection over all dimensions leaves few entries to measure.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.runtime import checkpointed, small_side, stored
from blotter.llm.whole_vectors import packed, unpacked, usable
from blotter.sources.tables import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096

# Components that a task compares at a time.
BLOCK = 1 << 19


class Codebook:
    """Up to 64 entries of one part, ready for the search of the nearest."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.order = entries.argsort(axis=0)
        self.sorted = np.take_along_axis(entries, self.order, axis=0)
        bits = np.uint64(1) << self.order.astype(np.uint64)
        self.before = np.vstack([np.zeros_like(bits[:1]), np.bitwise_or.accumulate(bits, axis=0)])
        self.widest = int(np.ptp(entries, axis=0).argmax()) if entries.size else 0

    def near(self, rows: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Bit masks of the entries that differ from each row by at most its radius in every dimension."""
        masks = np.full(len(rows), ~np.uint64(0))
        for d, column in enumerate(rows.T):
            low = np.searchsorted(self.sorted[:, d], column - radius, "left")
            high = np.searchsorted(self.sorted[:, d], column + radius, "right")
            masks &= self.before[high, d] & ~self.before[low, d]
        return masks

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry of each row, the lowest of equally near ones, and its squared distance.

        The radius is the distance of the entry that comes next in the widest
        dimension, so the nearest one is always within it.
        """
        place = np.searchsorted(self.sorted[:, self.widest], rows[:, self.widest]).clip(max=len(self.entries) - 1)
        guess = self.entries[self.order[place, self.widest]]
        masks = self.near(rows, np.ceil(np.sqrt(((rows - guess) ** 2).sum(1))).astype(np.int64) + 1)
        codes, least = np.zeros(len(rows), np.uint8), np.full(len(rows), np.iinfo(np.int64).max)
        for number, entry in enumerate(self.entries):
            asked = np.flatnonzero(masks >> np.uint64(number) & np.uint64(1))
            distance = ((rows[asked] - entry) ** 2).sum(1)
            closer = distance < least[asked]
            codes[asked[closer]], least[asked[closer]] = number, distance[closer]
        return codes, least


def assigned(batches: Iterator[pa.RecordBatch], books: list[Codebook]
             ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of rows with their numbers, and code and squared distance of each part."""
    width = books[0].entries.shape[1]
    for batch in batches:
        step = max(1, BLOCK // max(1, width * len(books)))
        for first in range(0, batch.num_rows, step):
            run = batch.slice(first, step)
            rows = unpacked(run.column("whole"), width * len(books)).astype(np.int64)
            found = [book.nearest(rows[:, p * width:(p + 1) * width]) for p, book in enumerate(books)]
            yield run, rows, np.stack([codes for codes, _ in found], 1), np.stack([least for _, least in found], 1)


def moved(vectors: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; one without any stays."""
    parts, count, width = entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(part) for part in entries]
        totals, members = np.zeros_like(entries), np.zeros(entries.shape[:2], np.int64)
        for _, rows, codes, _ in assigned(batches, books):
            for p in range(parts):
                np.add.at(totals[p], codes[:, p], rows[:, p * width:(p + 1) * width])
                members[p] += np.bincount(codes[:, p], minlength=count)
        yield pa.record_batch([pa.array(np.arange(entries.size)), pa.array(totals.ravel()),
                               pa.array(np.repeat(members.ravel(), width))], ["place", "total", "members"])

    found = (vectors.select("whole").mapInArrow(sums, "place long, total long, members long").where("members > 0")
             .groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"),
                                   F.sum("members").alias("members")))
    out = entries.copy().ravel()
    for row in found.collect():  # one row per component of the codebooks
        out[row.place] = int(row.total) // row.members
    return out.reshape(entries.shape)


def fitted(vectors: DataFrame, parts: int, length: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, component), from the vectors with the smallest ids on."""
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(entries).select("whole").toArrow()
    books = unpacked(first["whole"], length).astype(np.int64).reshape(len(first), parts, length // parts)
    books = books.swapaxes(0, 1)
    for _ in range(rounds if len(first) else 0):
        books = moved(vectors, books)
    return books


def compressed(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
               scale: int = SCALE, keep: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks that decode them.

    ``vectors`` has ``vec_id`` and ``embedding``; a component x counts as
    floor(``scale`` * x).  Returns a row for each with ``vec_id``, the columns
    in ``keep``, ``code`` (the number of an entry per part, two hex digits each)
    and ``error`` (squared distance to those entries), and an array of the
    final entries (part, entry, component).  A codebook starts with the vectors of the
    smallest ids and is improved ``rounds`` times over all vectors; it has at
    most 64 ``entries``, and fewer if there are fewer vectors.

    Vectors that are null or hold null or non-finite components are left out.
    Shorter vectors, and a length that ``parts`` does not divide, count as
    filled up with zeros.  Repeated rows and null ids stay.  Components so large
    that an error would not fit in 64 bits count as the largest that does.
    """
    if not 1 <= entries <= 64:
        raise ValueError("a codebook has 1 to 64 entries")
    kept = usable(vectors.select("vec_id", *keep, "embedding"))
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 1
    length = -(-longest // parts) * parts
    rows = stored(packed(kept, length, scale), "whole-vectors")
    books = fitted(rows, parts, length, entries, rounds)
    names = [name for name in rows.columns if name != "whole"]

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, _, numbers, least in assigned(batches, [Codebook(part) for part in books]):
            yield pa.record_batch([*(run.column(name) for name in names), pa.array([row.tobytes().hex() for row in numbers]),
                                   pa.array(least.sum(1))], [*names, "code", "error"])

    schema = rows.drop("whole").withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}).schema
    return rows.mapInArrow(codes, schema), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings of a folder, with their error by label and a checksum of the codebooks."""
    coded, books = compressed(read_table(spark, folder, "embeddings"), keep=("label",))
    coded = checkpointed(coded)
    checksum = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    errors = small_side(checkpointed(coded.groupBy(F.col("label").alias("of")).agg(
        F.sum(F.col("error").cast("decimal(38,0)")).try_cast("long").alias("label_error"))))
    return (coded.join(errors, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256")))
