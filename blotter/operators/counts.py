"""Counts of crimes by day, month, year, borough, category and jurisdiction.

Every count is a single grouped aggregate over the fact rows: Spark computes a
partial count in each task before the shuffle, so a hot borough or category
costs no more than any other key.  Dimension joins are broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import DAY_SQL, calendar_days, in_year, on_day, with_day, year_range
from blotter.operators.dimensions import with_description, with_jurisdiction
from blotter.schema import BOROUGHS, DEFAULT_YEAR, ENTRY_COORDS, IMPORT_COORDS

# DuckDB view of the crime table with the parsed day, shared by the reference SQL below.
CRIME_DAYS_SQL = f"crime_days AS (SELECT *, {DAY_SQL.format(col='date')} AS day FROM crime)"


def dated(crimes: DataFrame) -> DataFrame:
    """Crime rows that have a day, with it as ``day``."""
    return with_day(crimes).where(F.col("day").isNotNull())


def counted(crimes: DataFrame, *keys) -> DataFrame:
    """``day, *keys, n``: rows counted per date text and keys, for rows that have a day.

    A crime's day depends on its date text only, so rows are first counted
    per (text, keys) - a partial aggregate in every task - and the text is
    read once per group instead of once per row.  Callers re-aggregate with
    ``sum("n")``.  On a typed table the day filters still reach the scan.
    """
    pre = crimes.groupBy("date", *keys).agg(F.count(F.lit(1)).alias("n"))
    return with_day(pre).where(F.col("day").isNotNull()).drop("date")


def _total() -> F.Column:
    return F.sum("n").cast("long").alias("n")


def crimes_per_day(crimes: DataFrame) -> DataFrame:
    """``date, n``: rows per day over every day on record."""
    return counted(crimes).groupBy(F.col("day").alias("date")).agg(_total())


CRIMES_PER_DAY_SQL = f"""
WITH {CRIME_DAYS_SQL}
SELECT day AS date, count(*) AS n FROM crime_days WHERE day IS NOT NULL GROUP BY day
"""


def daily_counts(crimes: DataFrame, descriptions: DataFrame, day: dt.date) -> DataFrame:
    """``borough, description, n``: one day's crimes by borough and category."""
    rows = counted(on_day(crimes, day), "borough", "crime_description_id").where(F.col("day") == F.lit(day))
    return with_description(rows, descriptions).groupBy("borough", "description").agg(_total())


DAILY_COUNTS_SQL = f"""
WITH {CRIME_DAYS_SQL}
SELECT c.borough, d.description, count(*) AS n
FROM crime_days c JOIN crime_description d ON c.crime_description_id = d.id
WHERE c.day = DATE '2012-05-06'
GROUP BY c.borough, d.description
"""


def daily_counts_all_days(crimes: DataFrame, descriptions: DataFrame) -> DataFrame:
    """``date, borough, description, n`` for every day on record."""
    rows = counted(crimes, "borough", "crime_description_id")
    return (with_description(rows, descriptions)
            .groupBy(F.col("day").alias("date"), "borough", "description").agg(_total()))


DAILY_COUNTS_ALL_DAYS_SQL = f"""
WITH {CRIME_DAYS_SQL}
SELECT c.day AS date, c.borough, d.description, count(*) AS n
FROM crime_days c JOIN crime_description d ON c.crime_description_id = d.id
WHERE c.day IS NOT NULL
GROUP BY c.day, c.borough, d.description
"""


def daily_counts_with_zeros(crimes: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``date, n`` for every calendar day of ``year``, 0 on days without crimes."""
    start, end = year_range(year)
    counts = (counted(crimes).where(in_year(F.col("day"), year))
              .groupBy(F.col("day").alias("date")).agg(_total()))
    spine = calendar_days(crimes.sparkSession, start, end - dt.timedelta(days=1))
    return (spine.join(counts, "date", "left")
            .select("date", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


DAILY_COUNTS_WITH_ZEROS_SQL = f"""
WITH {CRIME_DAYS_SQL},
days AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2012-01-01', DATE '2012-12-31', INTERVAL 1 DAY) t(d)),
counts AS (SELECT day, count(*) AS n FROM crime_days WHERE day IS NOT NULL GROUP BY day)
SELECT days.date, coalesce(counts.n, 0)::BIGINT AS n FROM days LEFT JOIN counts ON counts.day = days.date
"""


def empty_days(crimes: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``date``: the calendar days of ``year`` without any crime row."""
    start, end = year_range(year)
    days = counted(crimes).where(in_year(F.col("day"), year)).select(F.col("day").alias("date"))
    spine = calendar_days(crimes.sparkSession, start, end - dt.timedelta(days=1))
    return spine.join(days, "date", "left_anti")


EMPTY_DAYS_SQL = f"""
WITH {CRIME_DAYS_SQL},
days AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2012-01-01', DATE '2012-12-31', INTERVAL 1 DAY) t(d))
SELECT date FROM days WHERE date NOT IN (SELECT day FROM crime_days WHERE day IS NOT NULL)
"""


def monthly_borough_counts(crimes: DataFrame) -> DataFrame:
    """``year, month, borough, n`` over the whole record."""
    return (counted(crimes, "borough")
            .groupBy(F.year("day").alias("year"), F.month("day").alias("month"), "borough").agg(_total()))


MONTHLY_BOROUGH_COUNTS_SQL = f"""
WITH {CRIME_DAYS_SQL}
SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, borough, count(*) AS n
FROM crime_days WHERE day IS NOT NULL GROUP BY ALL
"""


def category_counts_by_year(crimes: DataFrame, descriptions: DataFrame) -> DataFrame:
    """``year, description, n``; ids sharing a description merge."""
    return (with_description(counted(crimes, "crime_description_id"), descriptions)
            .groupBy(F.year("day").alias("year"), "description").agg(_total()))


CATEGORY_COUNTS_BY_YEAR_SQL = f"""
WITH {CRIME_DAYS_SQL}
SELECT CAST(year(c.day) AS INTEGER) AS year, d.description, count(*) AS n
FROM crime_days c JOIN crime_description d ON c.crime_description_id = d.id
WHERE c.day IS NOT NULL GROUP BY ALL
"""


def jurisdiction_counts(crimes: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """``year, jurisdiction_id, name, n``; ids sharing a name stay apart."""
    return (with_jurisdiction(counted(crimes, "jurisdiction_id"), jurisdictions)
            .groupBy(F.year("day").alias("year"), "jurisdiction_id", F.col("jurisdiction").alias("name"))
            .agg(_total()))


JURISDICTION_COUNTS_SQL = f"""
WITH {CRIME_DAYS_SQL}
SELECT CAST(year(c.day) AS INTEGER) AS year, c.jurisdiction_id, j.name, count(*) AS n
FROM crime_days c JOIN jurisdiction j ON c.jurisdiction_id = j.id
WHERE c.day IS NOT NULL GROUP BY ALL
"""


def borough_jurisdiction_counts(crimes: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """``year, borough, jurisdiction_id, name, n``; boroughs as stored, ids sharing a name stay apart."""
    return (with_jurisdiction(counted(crimes, "borough", "jurisdiction_id"), jurisdictions)
            .groupBy(F.year("day").alias("year"), "borough", "jurisdiction_id", F.col("jurisdiction").alias("name"))
            .agg(_total()))


BOROUGH_JURISDICTION_COUNTS_SQL = f"""
WITH {CRIME_DAYS_SQL}
SELECT CAST(year(c.day) AS INTEGER) AS year, c.borough, c.jurisdiction_id, j.name, count(*) AS n
FROM crime_days c JOIN jurisdiction j ON c.jurisdiction_id = j.id
WHERE c.day IS NOT NULL GROUP BY ALL
"""


def crime_counts_rollup(crimes: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Counts by year, month, borough and category with subtotals.

    One ``rollup`` (one shuffle) produces all four levels; ``grouping_id``
    tells a rolled-up NULL from a NULL borough value.  ``level`` names the
    deepest column present.
    """
    rows = with_description(counted(crimes, "borough", "crime_description_id"), descriptions).select(
        F.year("day").alias("year"), F.month("day").alias("month"), "borough", "description", "n")
    cube = (rows.rollup("year", "month", "borough", "description")
            .agg(_total(), F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, "description").when(F.col("gid") == 1, "borough")
             .when(F.col("gid") == 3, "month").when(F.col("gid") == 7, "year"))
    return (cube.where(F.col("gid") < 15)
            .select(level.alias("level"), "year", "month", "borough", "description", "n"))


CRIME_COUNTS_ROLLUP_SQL = f"""
WITH {CRIME_DAYS_SQL},
rows AS (
  SELECT CAST(year(c.day) AS INTEGER) AS year, CAST(month(c.day) AS INTEGER) AS month, c.borough, d.description
  FROM crime_days c JOIN crime_description d ON c.crime_description_id = d.id WHERE c.day IS NOT NULL)
SELECT 'description' AS level, year, month, borough, description, count(*) AS n FROM rows GROUP BY ALL
UNION ALL SELECT 'borough', year, month, borough, NULL, count(*) FROM rows GROUP BY year, month, borough
UNION ALL SELECT 'month', year, month, NULL, NULL, count(*) FROM rows GROUP BY year, month
UNION ALL SELECT 'year', year, NULL, NULL, NULL, count(*) FROM rows GROUP BY year
"""


def crime_source(coord_x, coord_y):
    """Where a crime row came from, told by its coordinates."""
    return (F.when(coord_x.isNull() | coord_y.isNull(), "missing")
            .when((coord_x == IMPORT_COORDS[0]) & (coord_y == IMPORT_COORDS[1]), "import")
            .when((coord_x == ENTRY_COORDS[0]) & (coord_y == ENTRY_COORDS[1]), "entry")
            .otherwise("surveyed"))


def crime_source_mix(crimes: DataFrame) -> DataFrame:
    """``year, month, source, n``: import, entry, surveyed or missing coordinates."""
    sources = crimes.select("date", crime_source(F.col("coord_x"), F.col("coord_y")).alias("source"))
    return (counted(sources, "source")
            .groupBy(F.year("day").alias("year"), F.month("day").alias("month"), "source").agg(_total()))


CRIME_SOURCE_MIX_SQL = f"""
WITH {CRIME_DAYS_SQL}
SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
  CASE WHEN coord_x IS NULL OR coord_y IS NULL THEN 'missing'
       WHEN coord_x = 980061 AND coord_y = 200006 THEN 'import'
       WHEN coord_x = 123 AND coord_y = 456 THEN 'entry' ELSE 'surveyed' END AS source,
  count(*) AS n
FROM crime_days WHERE day IS NOT NULL GROUP BY ALL
"""


def weekday_counts(crimes: DataFrame) -> DataFrame:
    """``year, weekday, n``: crimes per year and ISO weekday (1 Monday .. 7 Sunday)."""
    return (counted(crimes)
            .groupBy(F.year("day").alias("year"), (F.weekday("day") + 1).alias("weekday")).agg(_total()))


WEEKDAY_COUNTS_SQL = f"""
WITH {CRIME_DAYS_SQL}
SELECT CAST(year(day) AS INTEGER) AS year, CAST(isodow(day) AS INTEGER) AS weekday, count(*) AS n
FROM crime_days WHERE day IS NOT NULL GROUP BY ALL
"""


def standard_borough(borough) -> F.Column:
    """The standard name a stored borough value means, or NULL.

    The value, trimmed of spaces and upper-cased, must equal one of the five
    names; abbreviations and other spellings are not guessed.
    """
    cleaned = F.upper(F.trim(borough))
    return F.when(cleaned.isin(*BOROUGHS), cleaned)


def canonical_borough_counts(crimes: DataFrame) -> DataFrame:
    """``year, borough, n``: crimes per year and standard borough, variant spellings folded.

    Rows whose borough means no standard name are counted under NULL.
    Values are folded after the per-value pre-count, so the fold runs once
    per distinct value and day text.
    """
    return (counted(crimes, "borough")
            .groupBy(F.year("day").alias("year"), standard_borough(F.col("borough")).alias("borough"))
            .agg(_total()))


CANONICAL_BOROUGH_COUNTS_SQL = f"""
WITH {CRIME_DAYS_SQL}
SELECT CAST(year(day) AS INTEGER) AS year,
  CASE WHEN upper(trim(borough)) IN ('BROOKLYN', 'MANHATTAN', 'BRONX', 'QUEENS', 'STATEN ISLAND')
       THEN upper(trim(borough)) END AS borough,
  count(*) AS n
FROM crime_days WHERE day IS NOT NULL GROUP BY ALL
"""
