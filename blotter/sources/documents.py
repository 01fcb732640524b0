"""Day documents read straight from incoming folders of XML files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_day_document_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, content, modified_at``: one row per ``*.xml`` file under ``folder``, searched recursively.

    Each file is read whole into one row, in the same layout as the
    ``day_documents`` table, so every import job accepts the result.
    """
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.xml")
    return files.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"),
                        F.col("_metadata.file_modification_time").alias("modified_at"))
