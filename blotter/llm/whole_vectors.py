"""Embeddings as vectors of whole numbers, on which sums and comparisons are exact at any order of summing."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is not null and holds only finite numbers."""
    return vectors.where("embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) "
                         "AND abs(x) < double('Infinity'))")


def largest(length: int) -> int:
    """The largest component for which squared distances and inner products of ``length`` components fit in 64 bits."""
    return min(math.isqrt((1 << 61) // max(length, 1)), (1 << 31) - 1)


def whole(lists: pa.Array, length: int, scale: int) -> np.ndarray:
    """Rows of floor(``scale`` * component), filled up with zeros to ``length`` and held to :func:`largest`."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    numbers = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    out = np.zeros((len(lists), length), np.int32)
    out[np.arange(length) < sizes[:, None]] = np.clip(numbers, -largest(length), largest(length))
    return out


def packed(vectors: DataFrame, length: int, scale: int) -> DataFrame:
    """``vectors`` with ``embedding`` replaced by ``whole``, the bytes of its whole numbers."""
    names = [name for name in vectors.columns if name != "embedding"]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for row in whole(batch.column("embedding"), length, scale)]
            yield pa.record_batch([*(batch.column(name) for name in names), pa.array(rows, pa.binary())],
                                  [*names, "whole"])

    schema = vectors.drop("embedding").withColumn("whole", F.lit(b"")).schema
    return vectors.select(*names, "embedding").mapInArrow(of_batches, schema)


def unpacked(rows: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """The whole numbers of packed vectors, a row for each."""
    return np.frombuffer(b"".join(rows.to_pylist()), np.int32).reshape(len(rows), length)
