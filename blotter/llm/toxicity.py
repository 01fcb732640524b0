"""Toxicity scores from two Kneser-Ney models, one of toxic and one of ordinary text.

Both models are tables of words that grow with the corpus and cover all
scripts.  A word's chance in a class is its count there, less a discount, plus
its shared backoff chance times what the discounts of that class set free.  As
Kneser-Ney counts go, a word counts once for each different text that uses it,
and the shared backoff counts the texts of both classes.  So rare expressions
are about as likely in either class, and speak for neither.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.folds import FOLDS, fold, held_out
from blotter.llm.runtime import checkpointed, stored
from blotter.llm.textbytes import blocks, rolling_sums, spaced_lower, string_ranks
from blotter.sources.tables import read_table

# Standard errors (square roots) taken off each count, as they may be accidental.
DISCOUNT = 2

# The log ratio from which on a word speaks for toxic text.
MARGIN = 0.3

# A text's log-likelihoods are divided by its number of words to this power: with 1, a toxic passage would be
# outweighed by a long text around it; with 0, long texts would gather evidence by chance.
LENGTH_POWER = 0.5

# The most words that are sent to all tasks; these are the frequent ones, and the others are joined.
FREQUENT_WORDS = 1 << 17

# Words are dealt to this many slots by hash; one whose slot holds no telling word needs no join.
SLOTS = 1 << 22

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def distinct_words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, number of texts, and row and 64-bit hash of the different words of each, for runs of texts.

    Characters of three and more bytes belong to scripts of which many don't
    part words; each counts as a word together with the next.
    """
    for first, data, bounds in blocks(spaced_lower(texts)):
        inside = _IN_WORD[data]
        # Signs and punctuation: U+0080 to U+00BF, U+2000 to U+2FFF, U+3000 to U+303F.
        signs = np.flatnonzero(data == 0xC2)
        inside[signs] = inside[signs + 1] = False
        signs = np.flatnonzero(data >= 0xE2)
        signs = signs[(data[signs] == 0xE2) | (data[signs] == 0xE3) & (data[signs + 1] == 0x80)]
        inside[signs] = inside[signs + 1] = inside[signs + 2] = False
        wide = np.flatnonzero(inside & (data >= 0xE0))
        after = wide + 3 + (data[wide] >= 0xF0)
        wide_ends = after + np.where(inside[after] & (data[after] >= 0xE0), 3 + (data[after] >= 0xF0), 0)
        inside[wide] = inside[wide + 1] = inside[wide + 2] = inside[after - 1] = False
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = np.concatenate([edges[::2], wide]), np.concatenate([edges[1::2], wide_ends])
        words = string_ranks(rolling_sums(data), starts, ends).view(np.int64)
        rows = np.searchsorted(bounds, starts, "right") - 1
        order = np.lexsort((words, rows))
        words, rows = words[order], rows[order]
        new = np.ones(len(words), bool)
        new[1:] = (words[1:] != words[:-1]) | (rows[1:] != rows[:-1])
        yield first, len(bounds) - 1, rows[new], words[new]


def different_texts(documents: DataFrame, toxic: DataFrame) -> DataFrame:
    """``text, toxic`` once for each different labelled text, toxic if one of its copies is.

    The copies are found by hash, so that only the chosen texts are shuffled.
    """
    hashed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    chosen = (hashed.select("doc_id", "text_hash").join(toxic, "doc_id")
              .groupBy("text_hash").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")))
    return hashed.join(chosen.hint("merge"), ["doc_id", "text_hash"]).select("text", "toxic")


def count_words(labelled: DataFrame) -> DataFrame:
    """``word, n, toxic``: texts with each word, and how many of them are toxic."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for first, _, rows, words in distinct_words(batch.column("text")):
                found, at = np.unique(words, return_inverse=True)
                yield pa.record_batch(
                    [pa.array(found), pa.array(np.bincount(at, minlength=len(found))),
                     pa.array(np.bincount(at, toxic[first + rows], len(found)).astype(np.int64))], ["word", "n", "toxic"])

    return stored(labelled.select("text", "toxic").mapInArrow(of_batches, "word long, n long, toxic long")
                  .groupBy("word").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")), "word-counts")


def discount(count: Column) -> Column:
    return F.least(count, DISCOUNT * F.sqrt(count))


def telling_words(counts: DataFrame) -> DataFrame:
    """``word, n, ratio`` of the words that speak for toxic text.

    The ratio is the log of the word's chance in toxic over that in ordinary
    text, compared with the ratio of a word that neither class has seen, less
    ``MARGIN``.  Words that speak for ordinary text count like unseen ones: however many of them
    surround a toxic passage, it stays toxic.
    """
    toxic, ordinary = F.col("toxic"), F.col("n") - F.col("toxic")
    total = counts.agg(F.sum("n").alias("n"), F.sum(discount(toxic)).alias("toxic"),
                       F.sum(discount(ordinary)).alias("ordinary")).first()

    def chance(count: Column, freed: float | None) -> Column:
        """The chance in a class, divided by the share that the class leaves to the backoff."""
        return (count - discount(count)) / max(freed or 0, 1) + F.col("n") / max(total.n or 0, 1)

    ratio = F.log(chance(toxic, total.toxic)) - F.log(chance(ordinary, total.ordinary))
    return counts.select("word", "n", (ratio - MARGIN).alias("ratio")).where("ratio > 0")


def with_evidence(documents: DataFrame, telling: DataFrame) -> DataFrame:
    """Replace ``text`` by ``evidence``: how much likelier its different words are in toxic text, by its length.

    Texts without words have 0.  Up to ``FREQUENT_WORDS`` words are looked up
    in each task.  If there are more, the rarer ones are joined.
    """
    telling = checkpointed(telling)
    size, total = telling.agg(F.count("*"), F.sum("n")).first()
    # Fewer than FREQUENT_WORDS words can have more than that part of all counts.
    frequent = F.lit(True) if size <= FREQUENT_WORDS else F.col("n") > total / FREQUENT_WORDS
    known = telling.where(frequent).select("word", "ratio").orderBy("word").toArrow()
    # The last entry is for words that are not in the table.
    shared = documents.sparkSession.sparkContext.broadcast(
        (np.append(known["word"].to_numpy(), np.iinfo(np.int64).max), np.append(known["ratio"].to_numpy(), 0.0)))

    def looked_up(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(shared.value[0], words)
        return shared.value[0][at] == words, shared.value[1][at]

    @F.arrow_udf("total double, n long")
    def of_frequent(texts: pa.Array) -> pa.Array:
        sums, sizes = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for first, n, rows, words in distinct_words(texts):
            hit, ratio = looked_up(words)
            sums[first:first + n] = np.bincount(rows, np.where(hit, ratio, 0), n)
            sizes[first:first + n] = np.bincount(rows, minlength=n)
        return pa.StructArray.from_arrays([pa.array(sums), pa.array(sizes)], ["total", "n"])

    length = F.pow(F.greatest("found.n", F.lit(1)), F.lit(LENGTH_POWER))
    if size <= FREQUENT_WORDS:
        return (documents.withColumn("found", of_frequent("text"))
                .withColumn("evidence", F.col("found.total") / length).drop("text", "found"))

    others = telling.where(~frequent).select("word", "ratio")
    slots = others.select(F.col("word").bitwiseAND(F.lit(SLOTS - 1)).alias("slot")).distinct().toArrow()["slot"]
    filled = np.zeros(SLOTS, bool)
    filled[slots.to_numpy()] = True
    shared_slots = documents.sparkSession.sparkContext.broadcast(filled)

    def of_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, rows, words in distinct_words(batch.column("text")):
                rare = ~looked_up(words)[0] & shared_slots.value[words & (SLOTS - 1)]
                yield pa.record_batch([batch.column("text_hash").take(pa.array(first + rows[rare])),
                                       pa.array(words[rare])], ["text_hash", "word"])

    hashed = documents.withColumn("text_hash", F.xxhash64("text"))
    # Copies of a text have the same words, which count once.
    rare = (hashed.select("text_hash", "text").mapInArrow(of_others, "text_hash long, word long")
            .join(others.hint("merge"), "word")
            .groupBy("word", "text_hash").agg(F.first("ratio").alias("ratio"))
            .groupBy("text_hash").agg(F.sum("ratio").alias("rare")))
    return (hashed.withColumn("found", of_frequent("text")).drop("text").join(rare, "text_hash", "left")
            .withColumn("evidence", (F.col("found.total") + F.coalesce("rare", F.lit(0.0))) / length)
            .drop("text_hash", "found", "rare"))


def calibrate(values: np.ndarray, labels: np.ndarray, counts: np.ndarray, ridge: float = 1e-6) -> list[float]:
    """Slopes and offset of a logistic regression on the columns of ``values``, by Newton steps."""
    x = np.column_stack([values, np.ones(len(values))])
    penalty = np.full(x.shape[1], ridge) * max(counts.sum(), 1)
    w = np.zeros(x.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (counts * (labels - chance)) - penalty * w
        curve = (x * (counts * chance * (1 - chance))[:, None]).T @ x + np.diag(penalty) + 1e-9 * np.eye(len(w))
        w = w + np.linalg.solve(curve, slope)
    return w.tolist()


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``documents``, learning from the ``toxic`` labels of rows that are not held out.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1
    from a score of 0.5).  Three of the four learning folds are counted for the
    models, over their whole texts; the fourth sets how the evidence becomes a
    chance.  Null and empty texts get the score of a text without toxic words.
    Of several labels for a ``doc_id`` the highest counts; null labels count
    for nothing.  Without documents the result is empty, and without labels no
    text is told from another.
    """
    toxic = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    last = fold(F.col("doc_id")) == FOLDS - 1
    learned = documents.where(fold(F.col("doc_id")).between(1, FOLDS - 2))
    counts = count_words(different_texts(learned, toxic))
    found = checkpointed(with_evidence(documents.select("doc_id", "text"), telling_words(counts)))
    binned = (found.where(last).join(toxic, "doc_id").groupBy(F.round("evidence", 3).alias("evidence"), "toxic")
              .agg(F.count("*").alias("n")).toPandas())
    slope, offset = calibrate(*(binned[k].to_numpy(float) for k in ("evidence", "toxic", "n")))
    chance = 1 / (1 + F.exp(-(F.col("evidence") * slope + offset)))
    return (found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), chance.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents of a folder."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
