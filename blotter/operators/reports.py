"""Reports of the incident application: daily listings, monthly recaps and
shares, the most affected borough and its most frequent crimes.

Each report aggregates the fact rows once (partial counts before the shuffle)
and finishes on the small aggregated result with a window or a top-k; the
fact table itself is never sorted or re-partitioned by borough.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.dates import in_month, in_year, on_day, with_day
from blotter.operators.counts import CRIME_DAYS_SQL, counted
from blotter.operators.dimensions import broadcast_small, with_description, with_jurisdiction
from blotter.schema import COMPAT_DESCRIPTION_ID_BOUND, DEFAULT_CATEGORY, DEFAULT_YEAR


def _count() -> F.Column:
    return F.count(F.lit(1)).alias("n")


def _total() -> F.Column:
    return F.sum("n").cast("long").alias("n")


def category_descriptions(descriptions: DataFrame, category: str) -> DataFrame:
    """Description rows whose category equals ``category`` ignoring case."""
    return descriptions.where(F.lower("description") == category.lower())


def of_category(crimes: DataFrame, descriptions: DataFrame, category: str) -> DataFrame:
    """Crime rows of one category: a broadcast semi join on the description id.

    Applied to the fact rows before any aggregation, so only the category's
    rows are counted.
    """
    ids = broadcast_small(category_descriptions(descriptions, category).select(
        F.col("id").alias("crime_description_id")))
    return crimes.join(ids, "crime_description_id", "left_semi")


def daily_report(crimes: DataFrame, descriptions: DataFrame, jurisdictions: DataFrame,
                 day: dt.date, ordered: bool = True) -> DataFrame:
    """``borough, description, desc_specificity, jurisdiction`` for one day.

    One row per crime row whose both ids exist, repeats kept.  ``ordered`` sorts
    them by borough then labels, for which Spark reads the crimes a second time.  Only the rows whose date text can name ``day`` are
    read further (see ``on_day``), and they stay one row per crime, so a day
    of any size streams through the broadcast joins.
    """
    rows = with_day(on_day(crimes, day)).where(F.col("day") == F.lit(day))
    rows = with_jurisdiction(with_description(rows, descriptions), jurisdictions)
    report = rows.select("borough", "description", "desc_specificity", "jurisdiction")
    return report.orderBy(*report.columns) if ordered else report


DAILY_REPORT_SQL = f"""
WITH {CRIME_DAYS_SQL}
SELECT c.borough, d.description, d.desc_specificity, j.name AS jurisdiction
FROM crime_days c JOIN crime_description d ON c.crime_description_id = d.id
JOIN jurisdiction j ON c.jurisdiction_id = j.id
WHERE c.day = DATE '2012-05-06'
"""


def monthly_recap(crimes: DataFrame, descriptions: DataFrame, month: int, year: int = DEFAULT_YEAR,
                  category: str = DEFAULT_CATEGORY) -> DataFrame:
    """``borough, crime_description_id, desc_specificity, n`` for one month of one category."""
    rows = (counted(of_category(crimes, descriptions, category), "borough", "crime_description_id")
            .where(in_month(F.col("day"), year, month)))
    rows = rows.join(broadcast_small(descriptions.select(
        F.col("id").alias("crime_description_id"), "desc_specificity")), "crime_description_id")
    return (rows.groupBy("borough", "crime_description_id", "desc_specificity").agg(_total())
            .orderBy("borough", "crime_description_id"))


MONTHLY_RECAP_SQL = f"""
WITH {CRIME_DAYS_SQL}
SELECT c.borough, c.crime_description_id, d.desc_specificity, count(*) AS n
FROM crime_days c JOIN crime_description d ON c.crime_description_id = d.id
WHERE c.day >= DATE '2012-01-01' AND c.day < DATE '2012-02-01' AND lower(d.description) = 'grand larceny'
GROUP BY ALL
"""


def monthly_recap_all_months(crimes: DataFrame, descriptions: DataFrame, year: int = DEFAULT_YEAR,
                             category: str = DEFAULT_CATEGORY) -> DataFrame:
    """``month, borough, crime_description_id, desc_specificity, n`` for all months of ``year``."""
    rows = (counted(of_category(crimes, descriptions, category), "borough", "crime_description_id")
            .where(in_year(F.col("day"), year)))
    rows = rows.join(broadcast_small(descriptions.select(
        F.col("id").alias("crime_description_id"), "desc_specificity")), "crime_description_id")
    return rows.groupBy(F.month("day").alias("month"), "borough", "crime_description_id",
                        "desc_specificity").agg(_total())


MONTHLY_RECAP_ALL_MONTHS_SQL = f"""
WITH {CRIME_DAYS_SQL}
SELECT CAST(month(c.day) AS INTEGER) AS month, c.borough, c.crime_description_id, d.desc_specificity, count(*) AS n
FROM crime_days c JOIN crime_description d ON c.crime_description_id = d.id
WHERE c.day >= DATE '2012-01-01' AND c.day < DATE '2013-01-01' AND lower(d.description) = 'grand larceny'
GROUP BY ALL
"""


def _share(counts: DataFrame, of: list[str]) -> DataFrame:
    """Add ``pct``: n * 100 divided by the total of ``of``, rounded down.

    The window runs over the aggregated counts, whose size is bounded by the
    number of months, boroughs and categories, not by the fact rows.
    """
    return (counts.withColumn("total", F.sum("n").over(Window.partitionBy(*of)))
            .withColumn("pct", F.expr("(n * 100) div total").cast("long")))


def monthly_share(crimes: DataFrame, descriptions: DataFrame, year: int = DEFAULT_YEAR,
                  category: str = DEFAULT_CATEGORY) -> DataFrame:
    """``month, borough, n, pct``: each borough's whole-number share of a month's crimes of a category."""
    rows = counted(of_category(crimes, descriptions, category), "borough").where(in_year(F.col("day"), year))
    counts = rows.groupBy(F.month("day").alias("month"), "borough").agg(_total())
    return _share(counts, ["month"]).select("month", "borough", "n", "pct")


MONTHLY_SHARE_SQL = f"""
WITH {CRIME_DAYS_SQL},
counts AS (
  SELECT CAST(month(c.day) AS INTEGER) AS month, c.borough, count(*) AS n
  FROM crime_days c
  WHERE c.day >= DATE '2012-01-01' AND c.day < DATE '2013-01-01'
    AND c.crime_description_id IN (SELECT id FROM crime_description WHERE lower(description) = 'grand larceny')
  GROUP BY ALL)
SELECT month, borough, n, (n * 100 // sum(n) OVER (PARTITION BY month))::BIGINT AS pct FROM counts
"""


def monthly_share_compat(crimes: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The original evolution report.

    Description ids below 44 (-1 included) stand for the category, no
    dimension is read; output month 1 also takes November's rows and month 2
    December's; the share is the integer part of the double ``n / total * 100``.
    Counts are made once per calendar month, then the two extra months are
    added to the small aggregate.
    """
    rows = (counted(crimes.where(F.col("crime_description_id") < COMPAT_DESCRIPTION_ID_BOUND), "borough")
            .where(in_year(F.col("day"), year)))
    per_month = rows.groupBy(F.month("day").alias("calendar_month"), "borough").agg(_total())
    m = F.col("calendar_month")
    targets = (F.when(m == 11, F.array(F.lit(11), F.lit(1)))
               .when(m == 12, F.array(F.lit(12), F.lit(2))).otherwise(F.array(m)))
    counts = (per_month.select(F.explode(targets).alias("month"), "borough", "n")
              .groupBy("month", "borough").agg(F.sum("n").alias("n")))
    total = F.sum("n").over(Window.partitionBy("month"))
    return counts.select("month", "borough", "n",
                         ((F.col("n") / total) * 100).cast("long").alias("pct"))


MONTHLY_SHARE_COMPAT_SQL = f"""
WITH {CRIME_DAYS_SQL},
rows AS (
  SELECT CAST(month(day) AS INTEGER) AS m, borough FROM crime_days
  WHERE day >= DATE '2012-01-01' AND day < DATE '2013-01-01' AND crime_description_id < 44),
mapped AS (
  SELECT m AS month, borough FROM rows
  UNION ALL SELECT 1, borough FROM rows WHERE m = 11
  UNION ALL SELECT 2, borough FROM rows WHERE m = 12),
counts AS (SELECT month, borough, count(*) AS n FROM mapped GROUP BY ALL)
SELECT month, borough, n, trunc((n / sum(n) OVER (PARTITION BY month)) * 100)::BIGINT AS pct FROM counts
"""


def monthly_share_by_category(crimes: DataFrame, descriptions: DataFrame,
                              year: int = DEFAULT_YEAR) -> DataFrame:
    """``category, month, borough, n, pct`` for every lower-cased category at once."""
    rows = with_description(counted(crimes, "borough", "crime_description_id")
                            .where(in_year(F.col("day"), year)), descriptions)
    counts = rows.groupBy(F.lower("description").alias("category"), F.month("day").alias("month"),
                          "borough").agg(_total())
    return _share(counts, ["category", "month"]).select("category", "month", "borough", "n", "pct")


MONTHLY_SHARE_BY_CATEGORY_SQL = f"""
WITH {CRIME_DAYS_SQL},
counts AS (
  SELECT lower(d.description) AS category, CAST(month(c.day) AS INTEGER) AS month, c.borough, count(*) AS n
  FROM crime_days c JOIN crime_description d ON c.crime_description_id = d.id
  WHERE c.day >= DATE '2012-01-01' AND c.day < DATE '2013-01-01'
  GROUP BY ALL)
SELECT category, month, borough, n, (n * 100 // sum(n) OVER (PARTITION BY category, month))::BIGINT AS pct
FROM counts
"""


def borough_category_share(crimes: DataFrame, descriptions: DataFrame,
                           year: int = DEFAULT_YEAR) -> DataFrame:
    """``borough, description, n, pct``: each category's share of a borough's crimes in ``year``."""
    rows = with_description(counted(crimes, "borough", "crime_description_id")
                            .where(in_year(F.col("day"), year)), descriptions)
    counts = rows.groupBy("borough", "description").agg(_total())
    return _share(counts, ["borough"]).select("borough", "description", "n", "pct")


BOROUGH_CATEGORY_SHARE_SQL = f"""
WITH {CRIME_DAYS_SQL},
counts AS (
  SELECT c.borough, d.description, count(*) AS n
  FROM crime_days c JOIN crime_description d ON c.crime_description_id = d.id
  WHERE c.day >= DATE '2012-01-01' AND c.day < DATE '2013-01-01'
  GROUP BY ALL)
SELECT borough, description, n, (n * 100 // sum(n) OVER (PARTITION BY borough))::BIGINT AS pct FROM counts
"""


def monthly_evolution(crimes: DataFrame, descriptions: DataFrame, year: int = DEFAULT_YEAR,
                      category: str = DEFAULT_CATEGORY) -> DataFrame:
    """``month, borough, n, prev_n, change`` for months 1-12 of every borough with rows.

    Each borough's twelve monthly counts are gathered into a map (at most
    twelve entries) and expanded over the months 1-12, so missing months get 0
    without pairing boroughs with a month table.
    """
    rows = counted(of_category(crimes, descriptions, category), "borough").where(in_year(F.col("day"), year))
    counts = rows.groupBy("borough", F.month("day").alias("month")).agg(_total())
    per_borough = counts.groupBy("borough").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("by_month"))
    months = per_borough.select("borough", "by_month",
                                F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    n = F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0)).cast("long")
    prev = F.when(F.col("month") > 1,
                  F.coalesce(F.try_element_at("by_month", F.col("month") - 1), F.lit(0)).cast("long"))
    return months.select("month", "borough", n.alias("n"), prev.alias("prev_n"),
                         (n - prev).alias("change"))


MONTHLY_EVOLUTION_SQL = f"""
WITH {CRIME_DAYS_SQL},
rows AS (
  SELECT CAST(month(c.day) AS INTEGER) AS month, c.borough FROM crime_days c
  WHERE c.day >= DATE '2012-01-01' AND c.day < DATE '2013-01-01'
    AND c.crime_description_id IN (SELECT id FROM crime_description WHERE lower(description) = 'grand larceny')),
boroughs AS (SELECT DISTINCT borough FROM rows),
months AS (SELECT CAST(m AS INTEGER) AS month FROM range(1, 13) t(m)),
grid AS (SELECT months.month, boroughs.borough FROM months, boroughs),
filled AS (
  SELECT g.month, g.borough,
    (SELECT count(*) FROM rows r WHERE r.month = g.month AND r.borough IS NOT DISTINCT FROM g.borough) AS n
  FROM grid g)
SELECT month, borough, n::BIGINT AS n,
  (lag(n) OVER (PARTITION BY borough ORDER BY month))::BIGINT AS prev_n,
  (n - lag(n) OVER (PARTITION BY borough ORDER BY month))::BIGINT AS change
FROM filled
"""


def borough_counts(crimes: DataFrame) -> DataFrame:
    """``borough, n`` over all rows with a non-NULL borough, any date."""
    return crimes.where(F.col("borough").isNotNull()).groupBy("borough").agg(_count())


def top_borough(crimes: DataFrame) -> DataFrame:
    """``borough, n``: the borough with the most rows, the smallest on ties."""
    return borough_counts(crimes).orderBy(F.desc("n"), F.asc("borough")).limit(1)


TOP_BOROUGH_SQL = """
SELECT borough, count(*) AS n FROM crime WHERE borough IS NOT NULL
GROUP BY borough ORDER BY n DESC, borough LIMIT 1
"""


def _top_borough_kinds(crimes: DataFrame) -> DataFrame:
    """``crime_description_id, n`` of the top borough, from one pass over the crimes.

    The list gathered for each borough is no longer than the description ids in use.
    """
    kinds = crimes.where(F.col("borough").isNotNull()).groupBy("borough", "crime_description_id").agg(_count())
    return (kinds.groupBy("borough")
            .agg(F.sum("n").alias("total"), F.collect_list(F.struct("crime_description_id", "n")).alias("kinds"))
            .orderBy(F.desc("total"), F.asc("borough")).limit(1).select(F.inline("kinds")))


def top_crimes(crimes: DataFrame, descriptions: DataFrame, k: int = 3) -> DataFrame:
    """``description, desc_specificity, n``: the k most frequent crimes in the top borough."""
    rows = with_description(_top_borough_kinds(crimes), descriptions)
    return (rows.groupBy("description", "desc_specificity").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "description", "desc_specificity").limit(k))


TOP_CRIMES_SQL = """
WITH top AS (SELECT borough FROM crime WHERE borough IS NOT NULL
             GROUP BY borough ORDER BY count(*) DESC, borough LIMIT 1)
SELECT d.description, d.desc_specificity, count(*) AS n
FROM crime c JOIN crime_description d ON c.crime_description_id = d.id
WHERE c.borough = (SELECT borough FROM top)
GROUP BY ALL ORDER BY n DESC, d.description, d.desc_specificity LIMIT 3
"""


def top_crimes_compat(crimes: DataFrame, descriptions: DataFrame, k: int = 3) -> DataFrame:
    """The original top-crimes report: grouped by sub-category alone, the
    smallest description of each group shown."""
    rows = with_description(_top_borough_kinds(crimes), descriptions)
    return (rows.groupBy("desc_specificity")
            .agg(F.min("description").alias("description"), F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "desc_specificity").limit(k)
            .select("description", "desc_specificity", "n"))


TOP_CRIMES_COMPAT_SQL = """
WITH top AS (SELECT borough FROM crime WHERE borough IS NOT NULL
             GROUP BY borough ORDER BY count(*) DESC, borough LIMIT 1)
SELECT min(d.description) AS description, d.desc_specificity, count(*) AS n
FROM crime c JOIN crime_description d ON c.crime_description_id = d.id
WHERE c.borough = (SELECT borough FROM top)
GROUP BY d.desc_specificity ORDER BY n DESC, d.desc_specificity LIMIT 3
"""


def top_crimes_per_borough(crimes: DataFrame, descriptions: DataFrame, k: int = 3) -> DataFrame:
    """``borough, rank, description, desc_specificity, n``: each borough's k most frequent crimes."""
    rows = with_description(crimes.where(F.col("borough").isNotNull()), descriptions)
    counts = rows.groupBy("borough", "description", "desc_specificity").agg(_count())
    order = Window.partitionBy("borough").orderBy(F.desc("n"), "description", "desc_specificity")
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("borough", "rank", "description", "desc_specificity", "n"))


TOP_CRIMES_PER_BOROUGH_SQL = """
WITH counts AS (
  SELECT c.borough, d.description, d.desc_specificity, count(*) AS n
  FROM crime c JOIN crime_description d ON c.crime_description_id = d.id
  WHERE c.borough IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY borough ORDER BY n DESC, description, desc_specificity) AS INTEGER) AS rank
  FROM counts)
SELECT borough, rank, description, desc_specificity, n FROM ranked WHERE rank <= 3
"""


def top_borough_per_month(crimes: DataFrame) -> DataFrame:
    """``year, month, borough, n``: the borough with the most rows in each month on record."""
    counts = (counted(crimes.where(F.col("borough").isNotNull()), "borough")
              .groupBy(F.year("day").alias("year"), F.month("day").alias("month"), "borough")
              .agg(_total()))
    order = Window.partitionBy("year", "month").orderBy(F.desc("n"), "borough")
    return (counts.withColumn("r", F.row_number().over(order)).where(F.col("r") == 1)
            .select("year", "month", "borough", "n"))


TOP_BOROUGH_PER_MONTH_SQL = f"""
WITH {CRIME_DAYS_SQL},
counts AS (
  SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, borough, count(*) AS n
  FROM crime_days WHERE day IS NOT NULL AND borough IS NOT NULL GROUP BY ALL)
SELECT year, month, borough, n FROM counts
QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY n DESC, borough) = 1
"""
