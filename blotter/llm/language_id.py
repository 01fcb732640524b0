"""Language identification by sparse logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.folds import fold, held_out
from blotter.llm.textbytes import blocks, spaced_lower
from blotter.sources.tables import read_table

UNDETERMINED = "und"

# Trigrams of bytes are hashed to this many features.
FEATURES = 1 << 15

# Different texts per language that the weights are fitted on; the document frequencies cover all rows.
FIT_DOCUMENTS = 600

# Share of them that sets the temperature instead.
CALIBRATION_SHARE = 0.25

# Documents with a lower score have no clear language.
MIN_SCORE = 0.4

# Everything but a-z and the bytes of non-ASCII characters counts as a space.
_LETTER = np.full(256, 32, np.uint32)
_LETTER[[*range(97, 123), *range(128, 256)]] = [*range(97, 123), *range(128, 256)]


def term_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, number of texts, and row, feature and count of each trigram, for runs of texts."""
    for first, data, bounds in blocks(spaced_lower(texts)):
        letters = _LETTER[data]
        codes = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(2654435761) >> np.uint32(17)
        rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        inside = rows[:-2] == rows[2:]
        keys, counts = np.unique((rows[:-2] * FEATURES + codes)[inside], return_counts=True)
        yield first, len(bounds) - 1, keys // FEATURES, keys % FEATURES, counts


@dataclass
class LanguageModel:
    """Weights by feature and language, inverse document frequencies, and the temperature of the scores."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, n: int, rows: np.ndarray, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = tf_idf(n, rows, features, counts, self.idf)
        return np.stack([np.bincount(rows, values * column[features], n) for column in self.weights.T], axis=1)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Most likely language and its probability; ``und`` and 0 for texts without a letter."""
        best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for first, n, *terms in term_counts(texts):
            chances = softmax(self.logits(n, *terms) / self.temperature)
            best[first:first + n], score[first:first + n] = chances.argmax(1), chances.max(1)
        spoken = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
        names = pa.array([*self.languages, UNDETERMINED])
        known = spoken.to_numpy(zero_copy_only=False) & bool(self.languages)
        return pa.StructArray.from_arrays(
            [names.take(pa.array(np.where(known, best, len(self.languages)))), pa.array(np.where(known, score, 0.0))],
            ["lang_pred", "score"])


def tf_idf(n: int, rows: np.ndarray, features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Damped counts times inverse document frequency, each row of length one."""
    values = (1 + np.log(counts)) * idf[features]
    return values / np.sqrt(np.maximum(np.bincount(rows, values ** 2, n), 1e-12))[rows]


def softmax(logits: np.ndarray) -> np.ndarray:
    if not logits.shape[-1]:
        return np.zeros((*logits.shape[:-1], 1))
    powers = np.exp(logits - logits.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def follow_the_regularised_leader(examples: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int = 4,
                                  alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> np.ndarray:
    """Weights of a multinomial logistic regression, most of them zero.

    Each example has its features, their values and its class.  Every step
    takes the weights that would have been best so far under the elastic net
    penalty ``l1``, ``l2``; a weight whose gradients stay within ``l1`` is zero.
    """
    sums, squares = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)

    for _ in range(epochs):
        for features, values, label in examples:
            z, n = sums[features], squares[features]
            w = weights(z, n)
            error = softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            grown = n + gradient ** 2
            sums[features] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / alpha * w
            squares[features] = grown
    return weights(sums, squares)


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature at which the labels are most likely."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.05, 20, 121)
    loss = [-np.log(np.maximum(softmax(logits / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and in how many of them each feature occurs."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros(FEATURES + 1, np.int64), 0
        for batch in batches:
            total += batch.num_rows
            for _, _, _, features, _ in term_counts(batch.column(0)):
                counts[:FEATURES] += np.bincount(features, minlength=FEATURES)
        counts[FEATURES] = total
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["feature", "n"])

    found = np.zeros(FEATURES + 1, np.int64)
    for row in texts.mapInArrow(of_batches, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect():
        found[row.feature] = row.n
    return int(found[FEATURES]), found[:FEATURES]


def fitting_sample(labelled: DataFrame) -> DataFrame:
    """About ``FIT_DOCUMENTS`` different texts of each ``lang``, or all, with their ``share`` (0 to 1) in hash order.

    Copies of a text count once, so that they neither crowd out other texts nor
    fill the sample.
    """
    hashed = labelled.withColumn("hash", F.xxhash64("text"))
    sizes = hashed.select("lang", "hash").distinct().groupBy("lang").agg(F.count("*").alias("n"))
    share = F.pmod("hash", F.lit(1 << 20)) / float(1 << 20) * F.col("n") / FIT_DOCUMENTS
    return (hashed.join(F.broadcast(sizes), "lang").withColumn("share", share).where("share < 1")
            .dropDuplicates(["lang", "hash"]).select("text", "lang", "share"))


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of all rows.

    Document frequencies are counted over all of them.  The weights are fitted
    on a sample of about ``FIT_DOCUMENTS`` different texts per language, chosen
    by hash, of which a part sets the temperature.  Rows with a null text or language
    are left out.  Without any rows the model knows no language.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    languages = sorted(row.lang for row in labelled.select("lang").distinct().collect())
    total, frequency = document_frequencies(labelled.select("text"))
    idf = np.log((1 + total) / (1 + frequency)) + 1
    if not languages:
        return LanguageModel([], idf, np.zeros((FEATURES, 0)))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, rows, features, counts in term_counts(batch.column("text")):
                cuts = pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32())
                yield pa.record_batch(
                    [batch.column("lang").slice(first, n), batch.column("share").slice(first, n),
                     pa.ListArray.from_arrays(cuts, pa.array(features, pa.int32())),
                     pa.ListArray.from_arrays(cuts, pa.array(counts, pa.int32()))],
                    ["lang", "share", "features", "counts"])

    sample = (fitting_sample(labelled)
              .mapInArrow(of_batches, "lang string, share double, features array<int>, counts array<int>").toArrow())
    sample = sample.sort_by([("share", "ascending"), ("lang", "ascending")])
    examples = []
    for name, features, counts in zip(*(sample[k].to_pylist() for k in ("lang", "features", "counts"))):
        features = np.array(features, np.int64)
        values = tf_idf(1, np.zeros(len(features), np.int64), features, np.array(counts), idf)
        examples.append((features, values, languages.index(name)))
    held = int(len(examples) * CALIBRATION_SHARE)
    weights = follow_the_regularised_leader(examples[held:], len(languages))
    logits = np.array([values @ weights[features] for features, values, _ in examples[:held]])
    return LanguageModel(languages, idf, weights, best_temperature(logits, np.array([x[2] for x in examples[:held]])))


def language(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text column."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        return shared.value.predict(texts)

    return predicted(text)


def learned(documents: DataFrame) -> LanguageModel:
    """The model of all documents that are not held out."""
    return fit(documents.where(fold(F.col("doc_id")) != 0))


def identify(documents: DataFrame) -> DataFrame:
    """Predict the language of every row, learning from the rows of ``documents`` that are not held out.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.  A null text
    or one without a letter is ``und`` with score 0.  Repeated rows are
    predicted alike; an empty table gives an empty result.
    """
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                            language(learned(documents), F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.*")


def in_clear_language(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents whose language can be told, columns unchanged."""
    found = language(learned(documents), F.col("text"))
    return documents.where((found["lang_pred"] != UNDETERMINED) & (found["score"] >= min_score))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents of a folder."""
    return identify(read_table(spark, folder, "documents"))
