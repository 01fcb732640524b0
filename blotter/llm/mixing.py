"""Mix the sources of a corpus to target weights, repeating no document more than a few times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.runtime import checkpointed, small_side
from blotter.sources.tables import read_table

MAX_EPOCHS = 3
WEIGHTS = (5.0, 2.0, 1.0)
SEED = 17

# Two digits of this many bits order the documents of a source for sampling.
DIGIT_BITS = 10


def word_count(text: Column) -> Column:
    """Number of words, separated by ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words that each source should give, as ``source``, ``source_size``, ``target``.

    ``sizes`` has a ``source`` and a ``size`` per document.  Sources in code
    point order, null last, take the weights in turn and share the total size.
    No target exceeds ``max_epochs`` times the size of its source; the excess
    goes to the others by weight until all are feasible.

    That fixed point has a closed form.  Raise one level for all sources,
    each receiving level x weight: they reach their cap in the order of
    cap / weight.  A running sum over this order shows which are full when the
    level stops, and what remains is shared by the weights of the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    filled = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
              .withColumn("cap", F.col("source_size") * max_epochs)
              .withColumn("ratio", F.col("cap") / F.col("weight"))
              .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
              .withColumn("level", F.col("left") / F.sum("weight").over(onwards)))
    level = F.min(F.when(F.col("level") < F.col("ratio"), F.struct("ratio", "level"))).over(everything)["level"]
    return filled.withColumn("stop", level).select(
        "source", "source_size",
        F.least(F.col("cap").cast("double"), F.coalesce(F.col("stop") * F.col("weight"), F.col("cap"))).alias("target"))


def _keyed(documents: DataFrame, seed: int) -> DataFrame:
    """Add ``first`` and ``second``: two digits of a seeded random order of the rows."""
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    span = F.lit(1 << DIGIT_BITS)
    return documents.withColumns({"first": F.pmod(order, span),
                                  "second": F.pmod(F.shiftright(order, DIGIT_BITS), span)})


def _source_plan(sized: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """How often each source is taken whole, and up to which digits once more."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    targets = checkpointed(
        source_targets(sized, weights, max_epochs).withColumn("whole", whole.cast("int"))
        .withColumn("need", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumnRenamed("source", "name"))
    of_source = F.col("source").eqNullSafe(F.col("name"))

    # The first digit in which the running size passes the need, then the nearest second digit within it.
    passed = (F.col("done") < F.col("need")) & (F.col("done") + F.col("words") >= F.col("need"))
    cut = (_running(sized, "first").join(targets, of_source).where(passed)
           .select("name", F.col("digit").alias("first_cut"), (F.col("need") - F.col("done")).alias("rest")))
    cut = checkpointed(cut)
    inner = sized.join(small_side(cut), of_source & (F.col("first") == F.col("first_cut")), "left_semi")
    fine = (_running(inner, "second").join(cut, of_source)
            .where(F.col("done") + F.col("words") / 2 <= F.col("rest"))
            .groupBy("source").agg(F.max("digit").alias("second_cut")))
    cuts = cut.join(fine, of_source, "left").select(F.col("name").alias("source"), "first_cut", "second_cut")
    return checkpointed(targets.join(cuts, of_source, "left").select(
        "name", "source_size", "target", "whole", F.coalesce("first_cut", F.lit(-1)).alias("first_cut"),
        F.coalesce("second_cut", F.lit(-1)).alias("second_cut")))


def _running(sized: DataFrame, digit: str) -> DataFrame:
    """Words of each source by digit, with ``done``: the words in its smaller digits."""
    before = Window.partitionBy("source").orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
    words = sized.groupBy("source", F.col(digit).alias("digit")).agg(F.sum("size").alias("words"))
    return words.withColumn("done", F.coalesce(F.sum("words").over(before), F.lit(0)))


def _with_copies(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    extra = (F.col("first") < F.col("first_cut")) | (
        (F.col("first") == F.col("first_cut")) & (F.col("second") <= F.col("second_cut")))
    return (keyed.join(small_side(plan), F.col("source").eqNullSafe(F.col("name")))
            .withColumn("copies", F.col("whole") + extra.cast("int")))


def _sized(documents: DataFrame, seed: int) -> DataFrame:
    keyed = _keyed(documents.select("doc_id", "source", "text"), seed)
    return checkpointed(keyed.select("doc_id", "source", "first", "second", word_count(F.col("text")).alias("size")))


def mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
        seed: int = SEED) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per document: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target``, ``copies`` and ``taken`` (size x copies).
    Every document of a source is taken target / source_size times, rounded
    down; one more copy goes to the documents that come first in a seeded
    random order, up to the point where the source is nearest its target.
    Reruns give the same mix, and rows with equal ``doc_id`` and text are taken
    alike.  A null source is a source of its own, a null or empty text has
    size 0, and an empty table gives an empty mix.
    """
    sized = _sized(documents, seed)
    return _with_copies(sized, _source_plan(sized, weights, max_epochs)).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
                    seed: int = SEED) -> DataFrame:
    """The documents as ``mix`` takes them: each row as often as it is taken, its columns unchanged."""
    plan = _source_plan(_sized(documents, seed), weights, max_epochs)
    own = F.struct(*(F.col(f"`{name}`") for name in documents.columns))
    keyed = _keyed(documents.select("doc_id", "source", "text", own.alias("row")), seed)
    return (_with_copies(keyed.select("source", "first", "second", "row"), plan)
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents of a folder with the standard weights."""
    return mix(read_table(spark, folder, "documents"))
