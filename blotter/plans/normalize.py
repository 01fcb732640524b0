"""Typed crime table: the stored text dates turned into DATE values.

Reports accept either the stored table or the typed one; on the typed table
their date-range filters reach the Parquet scan, and a table written by
:func:`write_typed_crimes` is ordered by date inside each file, so Parquet
min/max statistics let those filters skip most row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import with_day
from blotter.operators.counts import CRIME_DAYS_SQL, crime_source, dated, standard_borough
from blotter.operators.dimensions import descriptions_by_id, jurisdictions_by_id
from blotter.schema import CRIME, TYPED_CRIME


def normalize_crime_table(crimes: DataFrame) -> DataFrame:
    """``date`` (DATE) and the other crime columns unchanged, for rows with a readable day.

    Repeated rows stay repeated; rows without a day are left out (see
    :func:`unreadable_crime_rows`).
    """
    rows = with_day(crimes)
    return rows.where(F.col("day").isNotNull()).select(
        F.col("day").alias("date"), *[f.name for f in TYPED_CRIME.fields if f.name != "date"])


def unreadable_crime_rows(crimes: DataFrame) -> DataFrame:
    """Stored crime rows whose date text has no day, unchanged."""
    return with_day(crimes).where(F.col("day").isNull()).select(*[f.name for f in CRIME.fields])


def write_typed_crimes(crimes: DataFrame, path: str, quarantine_path: str,
                       partitions: int | None = None) -> None:
    """Write the typed table to ``path`` (which must not exist yet) and
    unreadable rows to ``quarantine_path`` (appended).

    Rows are range-partitioned on the date with a row hash as a second key,
    so one very busy day is still spread over several tasks, then sorted by
    date within each file; folders are split by year.
    """
    typed = normalize_crime_table(crimes)
    n = partitions or int(crimes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = F.xxhash64(*[F.col(f.name) for f in TYPED_CRIME.fields])
    (typed.repartitionByRange(n, F.col("date"), spread)
     .sortWithinPartitions("date")
     .withColumn("year", F.year("date"))
     .write.mode("errorifexists").partitionBy("year").parquet(path))
    unreadable_crime_rows(crimes).write.mode("append").parquet(quarantine_path)


def labelled_crimes(crimes: DataFrame, descriptions: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """``date, borough, description, desc_specificity, jurisdiction, coord_x, coord_y, source`` for analysts.

    One row per crime row with a day.  ``borough`` is a standard name or NULL,
    labels are NULL where an id has no dimension row, ``source`` tells where the
    row came from, and only surveyed rows keep their coordinates.
    """
    source = crime_source(F.col("coord_x"), F.col("coord_y"))
    rows = (dated(crimes).withColumn("source", source)
            .join(descriptions_by_id(descriptions), "crime_description_id", "left")
            .join(jurisdictions_by_id(jurisdictions), "jurisdiction_id", "left"))
    return rows.select(F.col("day").alias("date"), standard_borough(F.col("borough")).alias("borough"),
                       "description", "desc_specificity", "jurisdiction",
                       *(F.when(F.col("source") == "surveyed", F.col(axis)).alias(axis) for axis in ("coord_x", "coord_y")),
                       "source")


def clustered_by_date(rows: DataFrame) -> DataFrame:
    """Rows dealt out so that each day lies in few files; a very busy day still spreads over several tasks."""
    return rows.repartitionByRange(F.col("date"), F.xxhash64(*rows.columns))


LABELLED_CRIMES_SQL = f"""
WITH {CRIME_DAYS_SQL},
marked AS (
  SELECT *, CASE WHEN coord_x IS NULL OR coord_y IS NULL THEN 'missing'
    WHEN coord_x = 980061 AND coord_y = 200006 THEN 'import'
    WHEN coord_x = 123 AND coord_y = 456 THEN 'entry' ELSE 'surveyed' END AS source
  FROM crime_days WHERE day IS NOT NULL)
SELECT c.day AS date,
  CASE WHEN upper(trim(borough)) IN ('BROOKLYN', 'MANHATTAN', 'BRONX', 'QUEENS', 'STATEN ISLAND')
       THEN upper(trim(borough)) END AS borough,
  d.description, d.desc_specificity, j.name AS jurisdiction,
  CASE WHEN source = 'surveyed' THEN coord_x END AS coord_x, CASE WHEN source = 'surveyed' THEN coord_y END AS coord_y,
  source
FROM marked c LEFT JOIN crime_description d ON c.crime_description_id = d.id
  LEFT JOIN jurisdiction j ON c.jurisdiction_id = j.id
"""

NORMALIZE_CRIME_TABLE_SQL = """
SELECT CASE WHEN regexp_full_match(trim(date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       THEN try_cast(concat(split_part(trim(date), '/', 3), '-', lpad(split_part(trim(date), '/', 1), 2, '0'), '-',
                            lpad(split_part(trim(date), '/', 2), 2, '0')) AS DATE) END AS date,
  borough, coord_x, coord_y, crime_description_id, jurisdiction_id
FROM crime
WHERE date IS NOT NULL AND regexp_full_match(trim(date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
  AND try_cast(concat(split_part(trim(date), '/', 3), '-', lpad(split_part(trim(date), '/', 1), 2, '0'), '-',
                      lpad(split_part(trim(date), '/', 2), 2, '0')) AS DATE) IS NOT NULL
"""
