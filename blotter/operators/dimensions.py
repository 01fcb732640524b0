"""Dimension lookups and size-checked broadcasts.

The two dimensions are small and do not grow with the fact table, so joins
against them are broadcast and the fact rows never shuffle for a join.  The
broadcast is only requested after the dimension's row count has been checked
against a bound; past it, Spark's own join selection (sort-merge) applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.schema import UNKNOWN_ID

# Largest number of rows of a dimension-like table that is broadcast.
BROADCAST_MAX_ROWS = 200_000


def broadcast_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, each time, since a table may
    have grown.  Past the bound the plain join is returned and Spark picks a
    shuffle join.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def descriptions_by_id(descriptions: DataFrame, checked: bool = True) -> DataFrame:
    """``crime_description_id, description, desc_specificity`` ready to join on the fact key."""
    dim = descriptions.select(F.col("id").alias("crime_description_id"), "description", "desc_specificity")
    return broadcast_small(dim) if checked else dim


def jurisdictions_by_id(jurisdictions: DataFrame, checked: bool = True) -> DataFrame:
    dim = jurisdictions.select(F.col("id").alias("jurisdiction_id"), F.col("name").alias("jurisdiction"))
    return broadcast_small(dim) if checked else dim


def description_lookup(descriptions: DataFrame) -> DataFrame:
    """Lowest id per exact (description, specificity) label.

    Keyed ``desc_crime, desc_specificity`` to join day-document fields.
    """
    lookup = (descriptions.groupBy("description", "desc_specificity")
              .agg(F.min("id").alias("crime_description_id"))
              .withColumnRenamed("description", "desc_crime"))
    return broadcast_small(lookup)


def jurisdiction_lookup(jurisdictions: DataFrame) -> DataFrame:
    """Lowest id per exact jurisdiction name, keyed ``jurisdiction``."""
    lookup = (jurisdictions.groupBy("name").agg(F.min("id").alias("jurisdiction_id"))
              .withColumnRenamed("name", "jurisdiction"))
    return broadcast_small(lookup)


def resolve_labels(rows: DataFrame, descriptions: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Add ``crime_description_id`` and ``jurisdiction_id`` for document labels.

    ``rows`` carries ``desc_crime``, ``desc_specificity`` and ``jurisdiction``
    text.  Each label becomes the lowest id with exactly equal labels (case,
    spaces and accents count), or -1 when none matches.
    """
    return (rows
            .join(description_lookup(descriptions), ["desc_crime", "desc_specificity"], "left")
            .join(jurisdiction_lookup(jurisdictions), ["jurisdiction"], "left")
            .withColumn("crime_description_id", F.coalesce("crime_description_id", F.lit(UNKNOWN_ID)))
            .withColumn("jurisdiction_id", F.coalesce("jurisdiction_id", F.lit(UNKNOWN_ID))))


def with_description(crimes: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Crimes whose description id exists, with its labels (inner join)."""
    return crimes.join(descriptions_by_id(descriptions), "crime_description_id", "inner")


def with_jurisdiction(crimes: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Crimes whose jurisdiction id exists, with its name as ``jurisdiction``."""
    return crimes.join(jurisdictions_by_id(jurisdictions), "jurisdiction_id", "inner")
