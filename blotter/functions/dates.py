"""Reading crime days from text and filtering by calendar ranges.

The crime table stores its day as text in ``MM/DD/YYYY`` form, but the data
also holds unpadded (``5/6/2012``), space-padded and unreadable values.  A
crime's day is the text with surrounding spaces removed, read as
month/day/four-digit year with one- or two-digit month and day, when that is a
real calendar date; otherwise the row has no day and matches no date filter.

All filters here are half-open ranges on a DATE column, so that on a typed
(normalised) crime table they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One- or two-digit month and day, four-digit year, nothing else.
DAY_TEXT_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# The standard stored form: two-digit month and day, four-digit year.
PADDED_DAY_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
# File names of day documents: NYP_MM_DD_YYYY.xml.
FILE_NAME_PATTERN = r"(?:^|/)NYP_([0-9]{2})_([0-9]{2})_([0-9]{4})\.xml\z"

# The same day rule for DuckDB, used by the reference SQL of the reports.
DAY_SQL = (
    "CASE WHEN regexp_full_match(trim({col}), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
    "THEN try_cast(concat(split_part(trim({col}), '/', 3), '-', "
    "lpad(split_part(trim({col}), '/', 1), 2, '0'), '-', "
    "lpad(split_part(trim({col}), '/', 2), 2, '0')) AS DATE) END"
)


def parse_day_text(text: Column, trim: bool = True) -> Column:
    """DATE read from ``M/D/YYYY`` text, or NULL when it is not a real date."""
    value = F.trim(text) if trim else text
    return F.when(value.rlike(DAY_TEXT_PATTERN), F.try_to_date(value, "M/d/yyyy"))


def with_day(crimes: DataFrame, name: str = "day") -> DataFrame:
    """Add the crime's day as a DATE column.

    A typed crime table (``date`` already a DATE) is used as is, which keeps
    date filters pushable to the Parquet scan.  A stored table has its text
    parsed once per row: the parse is produced by a one-element generator,
    because Catalyst pushes filters on a projected column below the
    projection and would repeat the parse in every filter conjunct.
    """
    if isinstance(crimes.schema["date"].dataType, T.DateType):
        return crimes.withColumn(name, F.col("date"))
    columns = [F.col(c) for c in crimes.columns if c != name]
    return crimes.select(*columns, F.explode(F.array(parse_day_text(F.col("date")))).alias(name))


def on_day(crimes: DataFrame, day: dt.date) -> DataFrame:
    """Crime rows that can fall on ``day``, found without parsing every row.

    On a typed table this is the date equality (pushed to the scan).  On a
    stored table it keeps the texts that, trimmed of spaces, spell ``day``
    with optional leading zeros; those are exactly the texts whose day is
    ``day``, so the full day rule applied afterwards drops nothing more.
    """
    if isinstance(crimes.schema["date"].dataType, T.DateType):
        return crimes.where(F.col("date") == F.lit(day))
    pattern = rf"^ *0?{day.month}/0?{day.day}/{day.year:04d} *\z"
    return crimes.where(F.col("date").rlike(pattern))


def near_range(crimes: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Crime rows that can fall between ``start`` and ``end`` inclusive, found without parsing every row.

    On a typed table this is the date range; on a stored one, the texts that
    end in one of its years.
    """
    if isinstance(crimes.schema["date"].dataType, T.DateType):
        return crimes.where(F.col("date").between(F.lit(start), F.lit(end)))
    years = "|".join(f"{year:04d}" for year in range(start.year, end.year + 1))
    return crimes.where(F.col("date").rlike(rf"/(?:{years}) *\z"))


def day_text(day: Column) -> Column:
    """The stored ``MM/DD/YYYY`` text of a DATE."""
    return F.date_format(day, "MM/dd/yyyy")


def year_range(year: int) -> tuple[dt.date, dt.date]:
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def month_range(year: int, month: int) -> tuple[dt.date, dt.date]:
    start = dt.date(year, month, 1)
    end = dt.date(year + 1, 1, 1) if month == 12 else dt.date(year, month + 1, 1)
    return start, end


def in_range(day: Column, start: dt.date, end: dt.date) -> Column:
    """``start <= day < end``."""
    return (day >= F.lit(start)) & (day < F.lit(end))


def in_year(day: Column, year: int) -> Column:
    return in_range(day, *year_range(year))


def in_month(day: Column, year: int, month: int) -> Column:
    return in_range(day, *month_range(year, month))


def make_day(year: Column, month_text: Column, day_text_: Column) -> Column:
    """DATE from a year and month and day texts of one or two digits, else NULL."""
    month = F.trim(month_text)
    day = F.trim(day_text_)
    ok = month.rlike(r"^[0-9]{1,2}\z") & day.rlike(r"^[0-9]{1,2}\z")
    iso = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(ok, F.try_to_date(iso, "yyyy-MM-dd"))


def file_name_day(path: Column) -> Column:
    """The day named by a ``NYP_MM_DD_YYYY.xml`` file name, else NULL."""
    month = F.regexp_extract(path, FILE_NAME_PATTERN, 1)
    day = F.regexp_extract(path, FILE_NAME_PATTERN, 2)
    year = F.regexp_extract(path, FILE_NAME_PATTERN, 3)
    return F.when(path.rlike(FILE_NAME_PATTERN),
                  F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-dd"))


def file_name_of(day: Column) -> Column:
    """``NYP_MM_DD_YYYY.xml`` for a DATE."""
    return F.concat(F.lit("NYP_"), F.date_format(day, "MM_dd_yyyy"), F.lit(".xml"))


def calendar_days(spark, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, column ``date``.

    Generated on the executors from a one-row seed; the spine is as long as
    the range, never proportional to the data.
    """
    seed = spark.range(1).select(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY")).alias("d"))
    return seed.select(F.explode("d").alias("date"))
