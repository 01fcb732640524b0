"""Versions of a folder's tables, so that several tables change in one step.

``versions.parquet`` holds one row per version, which names the data of every
changed table.  Readers take the newest, so they see all of a change or nothing
of it.  ``sources.publish`` writes new versions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

VERSIONS = "number long, base string, tables map<string, array<string>>"


@dataclass(frozen=True)
class Version:
    """The data folders of each table that changed; the others lie in ``base`` under their own names."""

    number: int
    base: str
    tables: dict[str, list[str]] = field(default_factory=dict)


def is_stored(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema("any int").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def latest_version(spark: SparkSession, folder: str) -> Version:
    """The newest version of a folder; number 0, with every table under its own name, if nothing was published."""
    folder = folder.rstrip("/")
    path = f"{folder}/versions.parquet"
    newest = spark.read.schema(VERSIONS).parquet(path).orderBy(F.desc("number")).first() if is_stored(spark, path) else None
    return Version(newest.number, newest.base, newest.tables) if newest else Version(0, folder)
