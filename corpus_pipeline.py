"""Prepare a text corpus for training: from raw documents to token-ID files.

The stages drop documents without a clear language, keep one document of each
group of near duplicates, drop those that contain benchmark passages, mix the
sources to target weights, and write token-ID files.  Each takes the documents
that the one before it returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.llm import decontamination, language_id, mixing, simhash, token_files
from blotter.llm.runtime import new_path
from blotter.sources.tables import read_table


def clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language_id.in_clear_language(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.deduplicated(docs, words=3, distance=2)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.decontaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources come near their weights."""
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token-ID files; a row for each, as read back from them."""
    path = new_path(spark, "corpus-tokens")
    token_files.write_token_files(docs, token_files.default_tokenizer(), path)
    return token_files.read_token_files(spark, path)


STAGES = [
    ("language", clear_language),
    ("near duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
