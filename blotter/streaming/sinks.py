"""Idempotent micro-batch writes and stream sources over landing folders."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.sources import tables

BATCH_COLUMN = "batch_id"


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id=<id>`` of ``path``.

    A replayed batch (after a failure between the write and the commit of
    the stream's progress) carries the same id and rows, and dynamic
    partition overwrite replaces the earlier attempt instead of adding to it.
    """
    (rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(path))


def write_load(rows: DataFrame, path: str, checkpoint: str, batch_id: int) -> None:
    """Add one micro-batch to a table that others write to as well; read it with ``read_files``.

    The load is named after the stream's checkpoint folder and the batch, so a
    replayed batch replaces its earlier attempt and nothing else.
    """
    tables.write_load(rows, path, f"{zlib.crc32(checkpoint.encode()):08x}-{batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows written by :func:`write_batch`, without the batch column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())]))
    return reader.parquet(path).drop(BATCH_COLUMN)


def read_latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the newest partition written by :func:`write_batch`.

    Streams that keep a current result write one full snapshot per
    micro-batch; the newest snapshot is the current table.
    """
    snapshots = spark.read.parquet(path)
    latest = snapshots.agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return snapshots.join(F.broadcast(latest), BATCH_COLUMN, "left_semi").drop(BATCH_COLUMN)


def parquet_stream(spark: SparkSession, folder: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of rows from Parquet files arriving in ``folder``, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def xml_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw day-document files under ``folder`` as ``path, content, modified_at``.

    Each file is read whole (one row per file); nested incoming folders are
    searched recursively.
    """
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.xml"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(folder)
    return files.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"),
                        F.col("_metadata.file_modification_time").alias("modified_at"))
