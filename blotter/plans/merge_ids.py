"""Merging dimension ids that share one label."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.dimensions import broadcast_small

# Each key of the crime table with the label columns of its dimension.
DESCRIPTION_LABEL = ("description", "desc_specificity")
JURISDICTION_LABEL = ("name",)


def redundant_ids(dimension: DataFrame, label: tuple[str, ...]) -> DataFrame:
    """``id, kept``: ids whose label, compared exactly, also has a lower id, and the lowest one."""
    kept = F.min("id").over(Window.partitionBy(*label))
    return broadcast_small(dimension.select("id", kept.alias("kept")).where("id > kept").distinct())


def with_kept_ids(crimes: DataFrame, key: str, redundant: DataFrame) -> DataFrame:
    """Crime rows with each redundant id of ``key`` replaced by the kept one; all other ids stay."""
    merged = crimes.join(redundant.withColumnRenamed("id", key), key, "left").withColumn(key, F.coalesce("kept", key))
    return merged.select(*crimes.columns)


def merged_tables(crimes: DataFrame, descriptions: DataFrame, jurisdictions: DataFrame) -> dict[str, DataFrame]:
    """The crime table and both dimensions with one id for each label, by table name.

    Publish them together: the crime rows of one and the dimensions of another
    version do not fit.  Ids without a dimension row stay in the crime table.
    """
    desc, juris = redundant_ids(descriptions, DESCRIPTION_LABEL), redundant_ids(jurisdictions, JURISDICTION_LABEL)
    return {
        "crime": with_kept_ids(with_kept_ids(crimes, "crime_description_id", desc), "jurisdiction_id", juris),
        "crime_description": descriptions.join(desc, "id", "left_anti"),
        "jurisdiction": jurisdictions.join(juris, "id", "left_anti"),
    }


MERGE_DUPLICATE_IDS_SQL = """
WITH desc_ids AS (
  SELECT id, min(id) OVER (PARTITION BY description, desc_specificity) AS kept FROM crime_description),
juris_ids AS (SELECT id, min(id) OVER (PARTITION BY name) AS kept FROM jurisdiction)
SELECT c.date, c.borough, c.coord_x, c.coord_y, coalesce(d.kept, c.crime_description_id) AS crime_description_id,
  coalesce(j.kept, c.jurisdiction_id) AS jurisdiction_id
FROM crime c LEFT JOIN desc_ids d ON c.crime_description_id = d.id LEFT JOIN juris_ids j ON c.jurisdiction_id = j.id
"""
