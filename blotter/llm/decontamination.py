"""Find benchmark passages in documents, also where single words were replaced."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.runtime import checkpointed, small_side
from blotter.llm.textbytes import blocks, hashed_words, mixed
from blotter.sources.tables import read_table

# A passage is this many words in a row, of which at least MIN_EQUAL agree at the same place.
PASSAGE_WORDS = 13
MIN_EQUAL = 11

# Places of the words that a seed compares; it ignores those between.  In 13 words
# of which any two differ, at least one of these seeds fits somewhere.
SEEDS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))

# Bytes of benchmark text that are searched for in one pass over the documents.
PASS_BYTES = 32 << 20

# Bits of a hash that index the table telling whether any benchmark hash starts so.
_FILTER_BITS = 22

# Letters and digits make words: 0-9, a-z and every byte of a non-ASCII character.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, word hashes and word bounds of each run of lower-cased texts."""
    for row, data, bounds in blocks(pc.utf8_lower(texts)):
        yield row, *hashed_words(data, bounds, _IN_WORD)


def _seed_hashes(words: np.ndarray, seed: tuple[int, ...]) -> np.ndarray:
    """Hash of the compared words for each place where the seed fits."""
    n = max(0, len(words) - seed[-1])
    total = np.zeros(n, np.uint64)
    for place in seed:
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[place:place + n]
    return mixed(total)


class PassageIndex:
    """The words of benchmark texts, and where each seed hash occurs in them."""

    def __init__(self, texts: list[str]):
        parts = [part for part in _words(pa.array(texts, pa.large_string()))]
        lengths = np.concatenate([np.diff(bounds) for _, _, bounds in parts]) if parts else np.zeros(0, np.int64)
        self.words = np.concatenate([words for _, words, _ in parts]) if parts else np.zeros(0, np.uint64)
        self.bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        self.item = np.repeat(np.arange(len(lengths)), lengths)
        self.seeds = []
        # Items too short for the seeds are compared in all their words.
        short = [n for n in np.unique(lengths).tolist() if 0 < n <= SEEDS[0][-1]]
        for seed in [*SEEDS, *(tuple(range(n)) for n in short)]:
            hashes = _seed_hashes(self.words, seed)
            within = self.item[:len(hashes)] == self.item[seed[-1]:][:len(hashes)]
            at = np.flatnonzero(within & ((lengths[self.item[:len(hashes)]] == len(seed)) | (seed in SEEDS)))
            at = at[np.argsort(hashes[at], kind="stable")]
            maybe = np.zeros(1 << _FILTER_BITS, bool)
            maybe[hashes[at] >> np.uint64(64 - _FILTER_BITS)] = True
            self.seeds.append((seed, hashes[at], at, maybe))

    def search(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text, benchmark text and most equal words of a passage, for each pair of texts that share one."""
        found = [np.empty((2, 0), np.int64)]
        for seed, hashes, at, maybe in self.seeds:
            probes = _seed_hashes(words, seed)
            places = np.flatnonzero(maybe[probes >> np.uint64(64 - _FILTER_BITS)])
            first = np.searchsorted(hashes, probes[places], "left")
            counts = np.searchsorted(hashes, probes[places], "right") - first
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            found.append(np.stack([np.repeat(places, counts), at[np.repeat(first, counts) + nth]]))
        place, other = np.concatenate(found, axis=1)
        text, item = np.searchsorted(bounds, place, "right") - 1, self.item[other]
        best: dict[tuple[int, int], int] = {}
        for t, i, shift in np.unique(np.stack([text, item, place - other]), axis=1).T if len(place) else ():
            low = max(self.bounds[i], bounds[t] - shift)
            high = min(self.bounds[i + 1], bounds[t + 1] - shift)
            size = min(PASSAGE_WORDS, self.bounds[i + 1] - self.bounds[i])
            if high - low >= size:
                equal = np.cumsum(np.concatenate([[0], self.words[low:high] == words[low + shift:high + shift]]))
                most = int((equal[size:] - equal[:-size]).max())
                if most >= (MIN_EQUAL if size == PASSAGE_WORDS else size):
                    best[t, i] = max(most, best.get((t, i), 0))
        for (t, i), most in best.items():
            yield int(t), int(i), most


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain a passage of a benchmark item.

    A row for each document and benchmark text that share a passage: ``doc_id``,
    ``text_hash`` (XXH64 of the document, which tells rows with the same or no
    ``doc_id`` apart), ``item_id`` and ``equal_words``, the most words that
    agree within a passage.  Words are runs of letters and digits, compared
    without regard to case.  A passage is 13 words in a row with at most two
    replaced.  Shorter items must occur whole, however short they are.  Equal
    item texts count once, under the smallest ``item_id``.  Null and empty texts,
    and items without words, contain and match nothing.

    The benchmark is split into passes of bounded size, each of which is sent
    to all tasks; one pass serves up to 32 MB of benchmark text.
    """
    items = benchmark.where("text IS NOT NULL").groupBy("text").agg(F.min("item_id").alias("item_id"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = max(1, math.ceil(size / PASS_BYTES))
    found = [_one_pass(documents, items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k)) for k in range(passes)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _one_pass(documents: DataFrame, items: DataFrame) -> DataFrame:
    rows = items.orderBy("item_id", "text").collect()
    names = [row.item_id for row in rows]
    index = documents.sparkSession.sparkContext.broadcast(PassageIndex([row.text for row in rows]))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [(row + text, names[item], most) for row, words, bounds in _words(batch.column("text"))
                    for text, item, most in index.value.search(words, bounds)]
            at = pa.array([hit[0] for hit in hits], pa.int64())
            yield pa.record_batch(
                [batch.column("doc_id").take(at).cast(pa.int64()), batch.column("text_hash").take(at),
                 pa.array([hit[1] for hit in hits], pa.int64()), pa.array([hit[2] for hit in hits], pa.int32())],
                ["doc_id", "text_hash", "item_id", "equal_words"])

    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        of_batches, "doc_id long, text_hash long, item_id long, equal_words int")


def decontaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that contain a benchmark passage, columns unchanged."""
    leaked = small_side(checkpointed(leaks(documents, benchmark).select("doc_id", "text_hash").distinct()))
    return documents.join(leaked, documents["doc_id"].eqNullSafe(leaked["doc_id"])
                          & (F.xxhash64(documents["text"]) == leaked["text_hash"]), "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents of a folder."""
    return leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
