"""Statistics of crimes per day: extremes, mean and deviation, percentiles, outliers.

All of them start from the daily counts (one row per day with crimes), a
result bounded by the number of calendar days, and then aggregate it.  The
fact table is scanned once per statistic and reduced by a partial count
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.dates import in_year
from blotter.operators.counts import CRIME_DAYS_SQL, counted
from blotter.schema import DEFAULT_YEAR


def daily_totals(crimes: DataFrame, year: int | None = DEFAULT_YEAR, by: tuple[str, ...] = ()) -> DataFrame:
    """``*by, date, n``: rows per day (of ``year``, or of every year when None)."""
    rows = counted(crimes, *by)
    if year is not None:
        rows = rows.where(in_year(F.col("day"), year))
    return rows.groupBy(*by, F.col("day").alias("date")).agg(F.sum("n").cast("long").alias("n"))


def _extremes() -> list:
    return [
        F.min_by("date", F.struct(-F.col("n"), F.col("date"))).alias("max_date"),
        F.max("n").alias("max_n"),
        F.min_by("date", F.struct(F.col("n"), F.col("date"))).alias("min_date"),
        F.min("n").alias("min_n"),
    ]


def daily_extremes(crimes: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``max_date, max_n, min_date, min_n``: busiest and quietest day, earliest on ties."""
    days = daily_totals(crimes, year)
    return (days.agg(*_extremes(), F.count(F.lit(1)).alias("k")).where(F.col("k") > 0)
            .select("max_date", "max_n", "min_date", "min_n"))


DAILY_EXTREMES_SQL = f"""
WITH {CRIME_DAYS_SQL},
days AS (SELECT day AS date, count(*) AS n FROM crime_days
         WHERE day >= DATE '2012-01-01' AND day < DATE '2013-01-01' GROUP BY day)
SELECT (SELECT date FROM days ORDER BY n DESC, date LIMIT 1) AS max_date, max(n) AS max_n,
       (SELECT date FROM days ORDER BY n, date LIMIT 1) AS min_date, min(n) AS min_n
FROM days HAVING count(*) > 0
"""


def busiest_day_per_month(crimes: DataFrame) -> DataFrame:
    """``year, month, max_date, max_n, min_date, min_n`` for each month on record."""
    days = daily_totals(crimes, None)
    return days.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(*_extremes())


BUSIEST_DAY_PER_MONTH_SQL = f"""
WITH {CRIME_DAYS_SQL},
days AS (SELECT day AS date, count(*) AS n FROM crime_days WHERE day IS NOT NULL GROUP BY day),
ranked AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, date, n,
    row_number() OVER (PARTITION BY year(date), month(date) ORDER BY n DESC, date) AS hi,
    row_number() OVER (PARTITION BY year(date), month(date) ORDER BY n, date) AS lo
  FROM days)
SELECT year, month,
  max(CASE WHEN hi = 1 THEN date END) AS max_date, max(CASE WHEN hi = 1 THEN n END) AS max_n,
  max(CASE WHEN lo = 1 THEN date END) AS min_date, max(CASE WHEN lo = 1 THEN n END) AS min_n
FROM ranked GROUP BY year, month
"""


def _stats() -> list:
    """Daily statistics in the original truncated integer form and exactly.

    The integer variance is taken about the truncated mean m in one pass:
    sum((c - m)^2) = Q - 2 m S + K m^2, with S = sum(c), Q = sum(c^2), K days.
    """
    return [
        F.count(F.lit(1)).alias("n_days"),
        F.sum("n").cast("long").alias("total"),
        F.sum(F.col("n") * F.col("n")).cast("long").alias("q"),
        F.stddev_pop("n").alias("sd"),
    ]


def _finish_stats(agg: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    m = F.expr("total div n_days")
    variance = F.expr("(q - 2 * (total div n_days) * total + n_days * (total div n_days) * (total div n_days)) div n_days")
    return (agg.where(F.col("n_days") > 0)
            .withColumn("mean_int", m.cast("long"))
            .withColumn("variance_int", variance.cast("long"))
            .select(*keys, "n_days", "total", "mean_int", "variance_int",
                    F.floor(F.sqrt("variance_int")).cast("long").alias("stddev_int"),
                    F.round(F.col("total") / F.col("n_days"), 6).alias("mean"),
                    F.round("sd", 6).alias("stddev")))


def daily_stats(crimes: DataFrame, year: int | None = DEFAULT_YEAR) -> DataFrame:
    """``n_days, total, mean_int, variance_int, stddev_int, mean, stddev`` of crimes per day.

    ``year=None`` takes every day on record, as the original program did.
    """
    return _finish_stats(daily_totals(crimes, year).agg(*_stats()))


def _stats_sql(where: str, keys: str = "") -> str:
    key_cols = f"{keys}, " if keys else ""
    part = f"PARTITION BY {keys}" if keys else ""
    group = keys if keys else "ALL"
    return f"""
WITH {CRIME_DAYS_SQL},
d0 AS (SELECT {key_cols}day, count(*) AS n FROM crime_days WHERE {where} GROUP BY ALL),
days AS (SELECT *, sum(n) OVER ({part}) AS s_total, count(*) OVER ({part}) AS s_days FROM d0)
SELECT {key_cols}count(*)::BIGINT AS n_days, sum(n)::BIGINT AS total,
  (sum(n) // count(*))::BIGINT AS mean_int,
  (sum((n - s_total // s_days) * (n - s_total // s_days)) // count(*))::BIGINT AS variance_int,
  floor(sqrt(sum((n - s_total // s_days) * (n - s_total // s_days)) // count(*)))::BIGINT AS stddev_int,
  round(sum(n) / count(*), 6) AS mean, round(stddev_pop(n), 6) AS stddev
FROM days GROUP BY {group}
"""


DAILY_STATS_SQL = _stats_sql("day >= DATE '2012-01-01' AND day < DATE '2013-01-01'")
DAILY_STATS_ALL_YEARS_SQL = _stats_sql("day IS NOT NULL")
DAILY_STATS_PER_BOROUGH_SQL = _stats_sql(
    "day >= DATE '2012-01-01' AND day < DATE '2013-01-01' AND borough IS NOT NULL", "borough")


def daily_stats_per_borough(crimes: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The daily statistics of ``year`` for each non-NULL borough."""
    days = daily_totals(crimes.where(F.col("borough").isNotNull()), year, by=("borough",))
    return _finish_stats(days.groupBy("borough").agg(*_stats()), keys=("borough",))


def monthly_daily_stats(crimes: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``month, n_days, total, mean, stddev`` of crimes per day for each month of ``year``."""
    days = daily_totals(crimes, year)
    return (days.groupBy(F.month("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_days"), F.sum("n").cast("long").alias("total"),
                 F.stddev_pop("n").alias("sd"))
            .select("month", "n_days", "total", F.round(F.col("total") / F.col("n_days"), 6).alias("mean"),
                    F.round("sd", 6).alias("stddev")))


MONTHLY_DAILY_STATS_SQL = f"""
WITH {CRIME_DAYS_SQL},
days AS (SELECT day, count(*) AS n FROM crime_days
         WHERE day >= DATE '2012-01-01' AND day < DATE '2013-01-01' GROUP BY day)
SELECT CAST(month(day) AS INTEGER) AS month, count(*)::BIGINT AS n_days, sum(n)::BIGINT AS total,
  round(sum(n) / count(*), 6) AS mean, round(stddev_pop(n), 6) AS stddev
FROM days GROUP BY ALL
"""


def daily_count_percentiles(crimes: DataFrame, year: int = DEFAULT_YEAR,
                            accuracy: int = 10_000) -> DataFrame:
    """``n_days, p50, p90, p99``: approximate percentiles of crimes per day.

    ``percentile_approx`` keeps a bounded sketch per task, so the cost does not
    depend on how many days there are; with the default accuracy the rank
    error is at most 1/10000 of the day count.
    """
    days = daily_totals(crimes, year)
    pct = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (days.agg(F.count(F.lit(1)).alias("n_days"), pct.alias("p"))
            .where(F.col("n_days") > 0)
            .select("n_days", F.col("p")[0].cast("long").alias("p50"),
                    F.col("p")[1].cast("long").alias("p90"), F.col("p")[2].cast("long").alias("p99")))


def outlier_days(crimes: DataFrame, year: int = DEFAULT_YEAR, z: float = 3.0) -> DataFrame:
    """``date, n, score``: days whose count exceeds mean + z * stddev.

    The mean and deviation are a window over the year's daily counts, at most
    366 rows, so the single window partition stays small.
    """
    days = daily_totals(crimes, year)
    whole = Window.partitionBy()
    scored = (days.withColumn("mean", F.avg("n").over(whole))
              .withColumn("sd", F.stddev_pop("n").over(whole)))
    return (scored.where((F.col("sd") > 0) & (F.col("n") > F.col("mean") + F.lit(z) * F.col("sd")))
            .select("date", "n", F.round((F.col("n") - F.col("mean")) / F.col("sd"), 6).alias("score")))


OUTLIER_DAYS_SQL = f"""
WITH {CRIME_DAYS_SQL},
days AS (SELECT day AS date, count(*) AS n FROM crime_days
         WHERE day >= DATE '2012-01-01' AND day < DATE '2013-01-01' GROUP BY day),
s AS (SELECT avg(n) AS mean, stddev_pop(n) AS sd FROM days)
SELECT date, n, round((n - mean) / sd, 6) AS score FROM days, s WHERE sd > 0 AND n > mean + 3.0 * sd
"""
