"""Near-duplicate documents by SimHash fingerprints within a small Hamming distance."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from blotter.llm.components import connected_components
from blotter.llm.runtime import checkpointed
from blotter.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Fingerprints of one bucket up to which they are compared pair by pair.
PAIRED_BUCKET = 64

# Shingles whose bits are counted at a time; also the most that one byte can count.
_LANES = 255

# For each byte value, its eight bits as eight bytes, the highest bit first.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def shingle_hashes(text: str | None, words: int) -> list[int]:
    """XXH64 of every run of ``words`` words (A-Z lower-cased, joined by spaces); of the whole text if shorter."""
    found = (text or "").encode().lower().split()
    if len(found) <= words:
        return [xxh64_intdigest(b" ".join(found), HASH_SEED)] if found else []
    runs = zip(*(itertools.islice(found, k, None) for k in range(words)))
    return [xxh64_intdigest(run, HASH_SEED) for run in map(b" ".join, runs)]


def majority_bits(hashes: np.ndarray) -> int:
    """The bits set in more than half of the hashes, as an unsigned integer."""
    octets = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
    starts = np.arange(0, len(hashes), _LANES)
    lanes = np.add.reduceat(_SPREAD[octets], starts, axis=0).view(np.uint8)
    return int.from_bytes(np.packbits(lanes.sum(0, dtype=np.int64) * 2 > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` (XXH64) and the 64-bit ``fingerprint`` (as a signed long) of every row.

    The fingerprint of a text without words is 0.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.zeros(batch.num_rows, np.uint64)
            for row, text in enumerate(batch.column("text")):
                if hashes := shingle_hashes(text.as_py(), words):
                    prints[row] = majority_bits(np.array(hashes, np.uint64))
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), batch.column("text_hash"),
                                   pa.array(prints.view(np.int64))], ["doc_id", "text_hash", "fingerprint"])

    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        of_batches, "doc_id long, text_hash long, fingerprint long")


def bit_agreement(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits in how many fingerprints the two are equal."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            values = batch.column("fingerprint").to_numpy(zero_copy_only=False).astype(">i8")
            signs = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1)[:, ::-1].astype(np.float32) * 2 - 1
            total += ((len(signs) + signs.T @ signs) / 2).astype(np.int64)
        cells = np.arange(BITS * BITS)
        yield pa.record_batch([pa.array(cells), pa.array(total.ravel())], ["cell", "n"])

    cells = prints.mapInArrow(of_batches, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    agreement = np.zeros(BITS * BITS, np.int64)
    for row in cells.collect():
        agreement[row.cell] = row.n
    agreement = agreement.reshape(BITS, BITS)
    return int(agreement[0, 0]), agreement


def correlated_parts(agreement: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Split the bits into parts of about equal size, each holding bits that tend to agree or to disagree."""
    link = np.abs(agreement / max(n, 1) - 0.5)
    free, found = set(range(BITS)), []
    for k in range(parts):
        part = [min(free)]
        free.remove(part[0])
        while len(part) < BITS * (k + 1) // parts - BITS * k // parts:
            part.append(max(free, key=lambda bit: (link[bit, part].sum(), -bit)))
            free.remove(part[-1])
        found.append(sorted(part))
    return found


def _mask(bits: list[int]) -> int:
    """The given bits as a signed 64-bit integer."""
    value = sum(1 << bit for bit in bits)
    return value - (1 << 64) if value >> 63 else value


def allocate(costs: list[dict[int, float]], distance: int) -> list[int]:
    """Thresholds per part with the least total cost that still find every pair within ``distance``.

    A pair that differs in at most ``distance`` bits stays within the threshold
    of some part if the thresholds plus one add up to ``distance`` + 1; -1
    leaves a part out.  ``costs`` has the cost of each part by threshold.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for threshold, more in part.items():
                at, total = spent + threshold + 1, cost + more
                if at <= distance + 1 and (at not in step or total < step[at][0]):
                    step[at] = (total, [*chosen, threshold])
        best = step
    return best[distance + 1][1]


def probe_masks(prints: DataFrame, distance: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``distance`` bits are equal under one of them.

    Bits are grouped into parts by correlation.  The pairs that agree on a
    whole part are counted over all fingerprints; each bit left out at most
    doubles them.  The thresholds are set for the fewest keys and candidates.
    A part with threshold t gives a mask for each choice of t bits to leave out.
    """
    n, agreement = bit_agreement(prints)
    layouts = [correlated_parts(agreement, n, parts) for parts in range(2, distance + 2)] or [[[*range(BITS)]]]
    keys = [F.struct(F.lit(k).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_mask(part))).alias("value"))
            for k, part in enumerate(itertools.chain(*layouts))]
    pairs = (prints.select(F.explode(F.array(*keys)).alias("key")).groupBy("key.part", "key.value")
             .agg(F.count("*").cast("double").alias("n"))
             .groupBy("part").agg(F.sum(F.col("n") * (F.col("n") - 1) / 2).alias("pairs")))
    equal = {row.part: row.pairs for row in pairs.collect()}
    number, choices = itertools.count(), []
    for layout in layouts:
        costs = []
        for part in layout:
            found = equal.get(next(number), 0.0)
            costs.append({-1: 0.0} | {t: math.comb(len(part), t) * (n + found * 2 ** t) for t in range(distance + 1)})
        thresholds = allocate(costs, distance)
        choices.append((sum(cost[t] for cost, t in zip(costs, thresholds)), layout, thresholds))
    _, layout, thresholds = min(choices, key=lambda choice: choice[0])
    return [_mask([bit for bit in part if bit not in left_out]) for part, threshold in zip(layout, thresholds)
            if threshold >= 0 for left_out in itertools.combinations(part, threshold)]


def links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges that join the distinct fingerprints within ``distance`` bits of each other into components.

    ``distance`` is even.  Fingerprints equal under a mask form a bucket.  In
    buckets of up to ``PAIRED_BUCKET`` fingerprints every pair is compared.
    Larger ones are linked without pairs: two fingerprints are within 2r bits
    exactly if some value is within r bits of both.  So each fingerprint names
    all values within r bits of it, and those that name the same are linked.
    """
    if distance % 2:
        raise ValueError("the distance must be even")
    masks = F.array(*map(F.lit, probe_masks(prints, distance)))
    keys = prints.select("fingerprint", F.explode(masks).alias("mask")).withColumn(
        "value", F.col("fingerprint").bitwiseAND(F.col("mask")))
    sizes = keys.groupBy("mask", "value").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    buckets = checkpointed(keys.join(sizes, ["mask", "value"]))
    small = buckets.where(F.col("n") <= PAIRED_BUCKET).select("mask", "value", "fingerprint")
    other = small.withColumnRenamed("fingerprint", "other")
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= distance
    paired = (small.join(other, ["mask", "value"]).where((F.col("fingerprint") < F.col("other")) & near)
              .select("fingerprint", "other"))

    flips = [_mask([*bits]) for r in range(distance // 2 + 1) for bits in itertools.combinations(range(BITS), r)]
    free = F.filter(F.array(*map(F.lit, flips)), lambda flip: flip.bitwiseAND(F.col("mask")) == 0)
    named = (buckets.where(F.col("n") > PAIRED_BUCKET).select("fingerprint", F.explode(free).alias("flip"))
             .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value")))
    shared = (named.groupBy("value").agg(F.min("fingerprint").alias("other"), F.max("fingerprint").alias("last"))
              .where(F.col("other") < F.col("last")))
    starred = (named.join(shared, "value").where(F.col("fingerprint") != F.col("other"))
               .select("fingerprint", "other"))
    return paired.unionByName(starred)


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or over others.

    Returns a row per row of ``documents``: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest ``doc_id`` of the
    group.  Texts without words, null or empty, have fingerprint 0 and are
    linked like any other.  Rows with a null ``doc_id`` take part; a group of
    such rows alone has a null ``component_id``.  Equal fingerprints are
    compared once, however many documents have them.
    """
    prints = checkpointed(fingerprints(documents, words))
    return prints.join(_groups(prints, distance), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def _groups(prints: DataFrame, distance: int) -> DataFrame:
    """``component`` (its smallest fingerprint) and ``component_id`` of each distinct fingerprint."""
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    components = connected_components(links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return labelled.join(smallest, "component").select("fingerprint", "component", "component_id")


def deduplicated(documents: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each group of near duplicates, columns unchanged: the one with the smallest ``doc_id``.

    A null ``doc_id`` comes last.  Of different texts that share the smallest
    ``doc_id`` of a group, and of rows that repeat both, one stays.
    """
    prints = checkpointed(fingerprints(documents, words))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"))
    kept = prints.join(_groups(prints, distance), "fingerprint").groupBy("component").agg(first.alias("first")).select("first.*")
    found = documents.join(kept, documents["doc_id"].eqNullSafe(kept["doc_id"])
                           & (F.xxhash64(documents["text"]) == kept["text_hash"]), "left_semi")
    repeated = prints.groupBy("doc_id", "text_hash").count().where("count > 1")
    # Whole documents are shuffled for this only if some row is repeated.
    return found if repeated.isEmpty() else found.dropDuplicates(["doc_id", "text"])


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near duplicates among all documents of a folder."""
    return near_duplicates(read_table(spark, folder, "documents"))
