"""Remove long passages that occur more than once in a corpus, byte by byte.

The search is prefix doubling as for a suffix array, on ranks that are hashes:
equal strings have equal ranks wherever they stand, so a rank never has to be
renumbered.  Spark groups positions by rank and drops those that are unique;
what is left is ranked again by longer strings, until they are as long as a
passage.

The first round need not look at every position.  Of the short strings in a
passage, the one with the smallest rank is its anchor.  Equal passages have
equal anchors, and neighbouring passages mostly share theirs.  So a document
falls into stretches of passages with one anchor, and a stretch whose anchor is
unique holds no repeated passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.runtime import small_side, stored
from blotter.llm.textbytes import blocks, mixed, rolling_sums, string_ranks
from blotter.sources.tables import read_table

PASSAGE_BYTES = 200

# Length of the strings that serve as anchors.
ANCHOR_BYTES = 50

# Passages that are compared together where stretches differ.
PART_STARTS = 16

# Distinct texts with repeats up to which their keys are sent to all tasks.
BROADCAST_TEXTS = 500_000


def smallest_in_window(ranks: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` ranks in a row."""
    n = len(ranks) - width + 1
    padded = np.full(-(-len(ranks) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(ranks)] = ranks
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, rank of the whole, text, first start and number of starts of each stretch of passages."""
    short = min(ANCHOR_BYTES, length)
    if len(data) < length:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    sums = rolling_sums(data)
    starts = np.arange(len(data) - short + 1)
    ranks = string_ranks(sums, starts, starts + short)
    anchors = smallest_in_window(ranks, length - short + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(anchors)]
    inside = np.arange(len(anchors)) + length <= bounds[text + 1]
    new = np.ones(len(anchors), bool)
    # A stretch also ends where its anchor falls behind, so equal passages are never in one stretch.
    new[1:] = (anchors[1:] != anchors[:-1]) | (ranks[:len(anchors) - 1] == anchors[:-1]) | (text[1:] != text[:-1])
    new |= ~inside
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(anchors)))
    first, size = first[inside[first]], size[inside[first]]
    whole = string_ranks(sums, first, first + size - 1 + length)
    return anchors[first], mixed(whole + size.astype(np.uint64)), text[first], first - bounds[text[first]], size


def _stretch_rows(texts: DataFrame, length: int) -> DataFrame:
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for row, data, bounds in blocks(batch.column("text")):
                anchor, whole, text, first, size = stretches(data, bounds, length)
                yield pa.record_batch(
                    [pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(keys[row + text]),
                     pa.array(first, pa.int32()), pa.array(size, pa.int32())],
                    ["anchor", "whole", "key", "first", "size"])

    return texts.select("key", "text").mapInArrow(of_batches, "anchor long, whole long, key long, first int, size int")


def _part_rows(texts: DataFrame, length: int, width: int) -> DataFrame:
    """Cut the ``spans`` of each text into parts of at most ``width`` passages.

    Parts begin at fixed distances from the anchor, so that equal passages lie
    in parts cut alike.  ``core`` ranks the string that all passages of such a
    part have in common, ``whole`` the string that the part covers.
    """
    short = min(ANCHOR_BYTES, length)

    def parts(data: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        sums = rolling_sums(data)
        starts = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        if width == 1:
            ranks = string_ranks(sums, starts, starts + length)
            return ranks, ranks, starts, np.ones(len(starts), np.int64)
        at = np.arange(len(data) - short + 1)
        ranks = string_ranks(sums, at, at + short)
        anchor = np.repeat([i + ranks[i:i + length - short + 1].argmin() for i in first], size)
        step = (anchor - starts) // width
        new = np.ones(len(starts), bool)
        new[1:] = (step[1:] != step[:-1]) | (anchor[1:] != anchor[:-1])
        begin = np.flatnonzero(new)
        n = np.diff(np.append(begin, len(starts)))
        start, core = starts[begin], anchor[begin] - step[begin] * width
        return (string_ranks(sums, core, core - width + 1 + length),
                string_ranks(sums, start, start + n - 1 + length), start, n)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, spans in zip(*(batch.column(name) for name in ("key", "text", "spans"))):
                first, size = np.divmod(spans.values.to_numpy(), 1 << 32)
                core, whole, start, n = parts(np.frombuffer(text.as_py().encode(), np.uint8), first, size)
                yield pa.record_batch(
                    [pa.array(core.view(np.int64)), pa.array(whole.view(np.int64)),
                     pa.array(np.full(len(n), key.as_py())), pa.array(start, pa.int32()), pa.array(n, pa.int32())],
                    ["anchor", "whole", "key", "first", "size"])

    return texts.select("key", "text", "spans").mapInArrow(
        of_batches, "anchor long, whole long, key long, first int, size int")


def _packed() -> Column:
    """First start and number of starts in one long, to keep lists of them short."""
    return F.shiftleft(F.col("first").cast("long"), 32) + F.col("size")


def _compared(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compare strings that have an anchor in common.

    Returns those that occur twice as a whole, all of whose passages repeat, and
    one of each kind where an anchor has several: these may share some passages.
    """
    kinds = stored(rows.groupBy("anchor", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "first", "size")).alias("one")), "kinds")
    twice = rows.join(kinds.where("n > 1"), ["anchor", "whole"], "left_semi").select("key", "first", "size")
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    return twice, kinds.join(several, "anchor", "left_semi").select("one.*")


def _with_spans(texts: DataFrame, unsure: DataFrame) -> DataFrame:
    """Each distinct text that has passages to look at again, with the list of them."""
    spans = stored(unsure.groupBy("key").agg(F.collect_list(_packed()).alias("spans")), "spans")
    some = texts.join(small_side(spans.select("key"), BROADCAST_TEXTS), "key", "left_semi")
    return some.dropDuplicates(["key"]).join(spans, "key")


def repeated_starts(texts: DataFrame, length: int) -> DataFrame:
    """Where repeated passages start: ``key``, ``first`` and ``size``, the number of starts in a row.

    ``texts`` has a row per document with ``text`` and its ``key``, which equal
    texts share.  Rows may repeat or overlap.
    """
    rows = _stretch_rows(texts, length)
    often = rows.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    stretched, unsure = _compared(stored(rows.join(often, "anchor", "left_semi"), "stretches"))

    # Around an edit, a few parts settle most passages at once; only the rest are ranked one by one.
    width = max(1, min(PART_STARTS, length // 4))
    parted, unsure = _compared(stored(_part_rows(_with_spans(texts, unsure), length, width), "parts"))
    passages = stored(_part_rows(_with_spans(texts, unsure), length, 1).drop("whole"), "passages")
    ranks = passages.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    shared = passages.join(ranks, "anchor", "left_semi").select("key", "first", "size")
    return stretched.unionByName(parted).unionByName(shared)


def remove_repeats(documents: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts elsewhere.

    Texts are compared as UTF-8 and whole; a string never spans two documents,
    but may repeat within one, and its occurrences may overlap.  What repeats is
    judged before anything is removed, so all occurrences go.  Returns a row
    per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs), ``kept_sha256`` of the bytes that stay, and ``kept``, those bytes.  A
    null text is empty, and repeated rows are repeats of each other.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("key"))
    starts = stored(repeated_starts(texts, length).groupBy("key").agg(F.collect_set(_packed()).alias("starts")), "starts")
    keys = small_side(starts.select("key"), BROADCAST_TEXTS)
    size = F.octet_length("text").cast("long")
    untouched = texts.join(keys, "key", "left_anti").select(
        "doc_id", size.alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"), F.col("text").cast("binary").alias("kept"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, text, found in zip(*(batch.column(name) for name in ("doc_id", "text", "starts"))):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                first, size = np.divmod(found.values.to_numpy(), 1 << 32)
                change = np.bincount(first, minlength=len(data) + 1) - np.bincount(
                    first + size - 1 + length, minlength=len(data) + 1)
                gone = np.cumsum(change)[:-1] > 0
                kept = data[~gone].tobytes()
                rows.append({"doc_id": name.as_py(), "n_bytes": len(data), "n_removed": int(gone.sum()),
                             "n_spans": int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()),
                             "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept": kept})
            yield pa.RecordBatch.from_pylist(rows, KEPT_SCHEMA)

    some = texts.join(keys, "key", "left_semi").join(starts, "key").select("doc_id", "text", "starts")
    return untouched.unionByName(some.mapInArrow(
        of_batches, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))


KEPT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                         ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from all documents of a folder."""
    return remove_repeats(read_table(spark, folder, "documents")).drop("kept")
