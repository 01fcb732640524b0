"""Reading and appending the incident tables.

Tables live as Parquet datasets named after the table (``crime.parquet`` and
so on) in one folder.  Readers pass the known schema so nothing is inferred,
and return lazy DataFrames: filters and column selections made later reach
the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import day_text
from blotter.schema import CRIME
from blotter.sources.versions import Version, latest_version


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_files(spark: SparkSession, *paths: str) -> DataFrame:
    """All rows of a Parquet table, whether its files lie in ``paths`` themselves or in a folder per load.

    Streams keep each of their loads in a folder of its own, so that a repeated
    load replaces itself.  Partition discovery would then hide the files beside
    those folders.
    """
    return spark.read.option("recursiveFileLookup", "true").parquet(*paths)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_files(spark, table_path(folder, name))


@dataclass(frozen=True)
class Tables:
    """Lazy readers for the tables of one folder, as its latest version has them."""

    spark: SparkSession
    folder: str

    @cached_property
    def version(self) -> Version:
        """The latest version when first asked for; later changes are not seen by this object."""
        return latest_version(self.spark, self.folder)

    def paths(self, name: str) -> list[str]:
        return self.version.tables.get(name) or [table_path(self.version.base, name)]

    def read(self, name: str) -> DataFrame:
        return read_files(self.spark, *self.paths(name))

    def read_stored_by(self, name: str) -> DataFrame:
        """A table stored with a folder for each value of a column; a filter on that column skips the other folders."""
        return self.spark.read.parquet(self.paths(name)[-1])

    @property
    def crime(self) -> DataFrame:
        return self.read("crime")

    @property
    def crime_description(self) -> DataFrame:
        return self.read("crime_description")

    @property
    def jurisdiction(self) -> DataFrame:
        return self.read("jurisdiction")

    @property
    def day_documents(self) -> DataFrame:
        return self.read("day_documents")

    @property
    def crime_entries(self) -> DataFrame:
        return self.read("crime_entries")


def as_stored_crimes(rows: DataFrame) -> DataFrame:
    """Crime rows in the stored layout, the day written as ``MM/DD/YYYY`` text."""
    return rows.select(
        day_text(F.col("date")).alias("date"),
        *[F.col(f.name).cast(f.dataType) for f in CRIME.fields if f.name != "date"],
    )


def write_load(rows: DataFrame, path: str, load: str) -> None:
    """Add rows to a table as the load of that name; read the table with :func:`read_files`.

    A repeated load replaces its earlier attempt and nothing else.
    """
    (rows.withColumn("load", F.lit(load)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load").parquet(path))


def append_rows(rows: DataFrame, path: str, load: str | None = None) -> None:
    """Add rows to a table, as a named load if ``load`` is given."""
    if load is None:
        rows.write.mode("append").parquet(path)
    else:
        write_load(rows, path, load)


def append_crimes(rows: DataFrame, path: str, load: str | None = None) -> None:
    """Append crime rows (typed or stored) to a Parquet crime table.

    The write commits as one job, so a failed append leaves no partial rows
    behind.  With a ``load`` name, running it again does not add the rows twice.
    """
    stored = rows if rows.schema["date"].dataType.simpleString() == "string" else as_stored_crimes(rows)
    append_rows(stored.select(*[f.name for f in CRIME.fields]), path, load)
