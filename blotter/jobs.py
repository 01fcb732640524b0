"""Entry points: one function per job, taking a session and the tables folder.

Each reads the tables it needs from ``folder`` (Parquet datasets named after
the tables) and returns the job's result as a lazy DataFrame.  Jobs that store
rows or files do so in the folder ``target``, by default a new one under the
shared folder of ``spark.checkpoint.dir``.  Parameters
default to the original reports' settings: the year 2012, the category
"grand larceny", the day 2012-05-06 and the month of January.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import file_name_day
from blotter.operators import counts, hotspots, quality, reports, series
from blotter.operators import daily_stats as stats
from blotter.plans import entries, export, ingest, merge_ids, normalize, reconcile, refresh
from blotter.schema import DEFAULT_CATEGORY, DEFAULT_YEAR
from blotter.session import run_dir
from blotter.sources.documents import read_day_document_files
from blotter.sources.publish import opened, publish
from blotter.sources.tables import Tables, table_path

REPORT_DAY = dt.date(2012, 5, 6)
RECAP_MONTH = 1


# Counts --------------------------------------------------------------------

def crimes_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return counts.crimes_per_day(Tables(spark, folder).crime)


def daily_counts(spark: SparkSession, folder: str, day: dt.date = REPORT_DAY) -> DataFrame:
    t = Tables(spark, folder)
    return counts.daily_counts(t.crime, t.crime_description, day)


def daily_counts_all_days(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return counts.daily_counts_all_days(t.crime, t.crime_description)


def daily_counts_with_zeros(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return counts.daily_counts_with_zeros(Tables(spark, folder).crime, year)


def empty_days(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return counts.empty_days(Tables(spark, folder).crime, year)


def monthly_borough_counts(spark: SparkSession, folder: str) -> DataFrame:
    return counts.monthly_borough_counts(Tables(spark, folder).crime)


def category_counts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return counts.category_counts_by_year(t.crime, t.crime_description)


def jurisdiction_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return counts.jurisdiction_counts(t.crime, t.jurisdiction)


def borough_jurisdiction_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return counts.borough_jurisdiction_counts(t.crime, t.jurisdiction)


def crime_hotspots(spark: SparkSession, folder: str, side: int = hotspots.SIDE) -> DataFrame:
    return hotspots.crime_hotspots(Tables(spark, folder).crime, side)


def crime_series(spark: SparkSession, folder: str, distance: int = series.DISTANCE, days: int = series.DAYS) -> DataFrame:
    """Crimes of one kind that follow each other closely in place and time."""
    t = Tables(spark, folder)
    return series.crime_series(t.crime, t.crime_description, run_dir(spark, "crime_series"), distance, days)


def crime_counts_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return counts.crime_counts_rollup(t.crime, t.crime_description)


def crime_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    return counts.crime_source_mix(Tables(spark, folder).crime)


def weekday_counts(spark: SparkSession, folder: str) -> DataFrame:
    return counts.weekday_counts(Tables(spark, folder).crime)


def canonical_borough_counts(spark: SparkSession, folder: str) -> DataFrame:
    return counts.canonical_borough_counts(Tables(spark, folder).crime)


# Reports -------------------------------------------------------------------

def daily_report(spark: SparkSession, folder: str, day: dt.date = REPORT_DAY,
                 ordered: bool = False) -> DataFrame:
    t = Tables(spark, folder)
    return reports.daily_report(t.crime, t.crime_description, t.jurisdiction, day, ordered)


def monthly_recap(spark: SparkSession, folder: str, month: int = RECAP_MONTH, year: int = DEFAULT_YEAR,
                  category: str = DEFAULT_CATEGORY) -> DataFrame:
    t = Tables(spark, folder)
    return reports.monthly_recap(t.crime, t.crime_description, month, year, category)


def monthly_recap_all_months(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                             category: str = DEFAULT_CATEGORY) -> DataFrame:
    t = Tables(spark, folder)
    return reports.monthly_recap_all_months(t.crime, t.crime_description, year, category)


def monthly_share(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                  category: str = DEFAULT_CATEGORY) -> DataFrame:
    t = Tables(spark, folder)
    return reports.monthly_share(t.crime, t.crime_description, year, category)


def monthly_share_compat(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return reports.monthly_share_compat(Tables(spark, folder).crime, year)


def monthly_share_by_category(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = Tables(spark, folder)
    return reports.monthly_share_by_category(t.crime, t.crime_description, year)


def borough_category_share(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = Tables(spark, folder)
    return reports.borough_category_share(t.crime, t.crime_description, year)


def monthly_evolution(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                      category: str = DEFAULT_CATEGORY) -> DataFrame:
    t = Tables(spark, folder)
    return reports.monthly_evolution(t.crime, t.crime_description, year, category)


def top_borough(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_borough(Tables(spark, folder).crime)


def top_crimes(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    t = Tables(spark, folder)
    return reports.top_crimes(t.crime, t.crime_description, k)


def top_crimes_compat(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    t = Tables(spark, folder)
    return reports.top_crimes_compat(t.crime, t.crime_description, k)


def top_crimes_per_borough(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    t = Tables(spark, folder)
    return reports.top_crimes_per_borough(t.crime, t.crime_description, k)


def top_borough_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_borough_per_month(Tables(spark, folder).crime)


# Daily statistics ------------------------------------------------------------

def daily_extremes(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return stats.daily_extremes(Tables(spark, folder).crime, year)


def daily_stats(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return stats.daily_stats(Tables(spark, folder).crime, year)


def daily_stats_all_years(spark: SparkSession, folder: str) -> DataFrame:
    return stats.daily_stats(Tables(spark, folder).crime, None)


def daily_stats_per_borough(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return stats.daily_stats_per_borough(Tables(spark, folder).crime, year)


def monthly_daily_stats(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return stats.monthly_daily_stats(Tables(spark, folder).crime, year)


def busiest_day_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return stats.busiest_day_per_month(Tables(spark, folder).crime)


def daily_count_percentiles(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return stats.daily_count_percentiles(Tables(spark, folder).crime, year)


def outlier_days(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, z: float = 3.0) -> DataFrame:
    return stats.outlier_days(Tables(spark, folder).crime, year, z)


# Data quality ----------------------------------------------------------------

def crime_date_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.crime_date_quality(Tables(spark, folder).crime)


def nonstandard_boroughs(spark: SparkSession, folder: str) -> DataFrame:
    return quality.nonstandard_boroughs(Tables(spark, folder).crime)


def dangling_crime_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.dangling_crime_keys(t.crime, t.crime_description, t.jurisdiction)


def duplicate_dimension_labels(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.duplicate_dimension_labels(t.crime_description, t.jurisdiction)


def repeated_crime_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_crime_rows(Tables(spark, folder).crime)


def approx_distinct_locations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_distinct_locations(Tables(spark, folder).crime)


def approx_top_crimes(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    t = Tables(spark, folder)
    return quality.approx_top_crimes(t.crime, t.crime_description, share)


def normalize_crime_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the typed crime table to ``target`` and return it; rows without a day go to a table beside it."""
    out = target or run_dir(spark, "normalize_crime_table")
    typed = table_path(out, "typed_crime")
    normalize.write_typed_crimes(Tables(spark, folder).crime, typed, table_path(out, "undated_crime"))
    return spark.read.parquet(typed).drop("year")


# Manual entries --------------------------------------------------------------

def insert_crimes(spark: SparkSession, folder: str, target: str | None = None, load: str | None = None) -> DataFrame:
    """Save the keyed entries to the crime table in ``target`` and return the result of each.

    Give a failed run its ``load`` name again to replace what it had written.
    """
    out = target or run_dir(spark, "insert_crimes")
    return entries.insert_into_tables(
        Tables(spark, folder).crime_entries, table_path(out, "crime"), table_path(out, "rejected_entries"),
        table_path(out, "accepted_entries"), load or uuid.uuid4().hex)


def entry_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    return entries.entry_reject_summary(Tables(spark, folder).crime_entries)


def entry_unknown_ids(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return entries.entry_unknown_ids(t.crime_entries, t.crime_description, t.jurisdiction)


def late_entries(spark: SparkSession, folder: str, lag_days: int = 30) -> DataFrame:
    return entries.late_entries(Tables(spark, folder).crime_entries, lag_days)


# Day documents -----------------------------------------------------------------

def validate_day_documents(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return ingest.validate_day_documents(ingest.spread(Tables(spark, folder).day_documents), year)


def document_crime_rows(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return ingest.document_crime_rows(ingest.spread(Tables(spark, folder).day_documents), year)


def import_days(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, target: str | None = None,
                load: str | None = None, positional: bool = False) -> DataFrame:
    """Import the day documents into the crime table in ``target`` and return the imported rows.

    Invalid files go to a table beside it.  Give a failed run its ``load`` name
    again to replace what it had written.
    """
    t = Tables(spark, folder)
    work = run_dir(spark, "import_days")
    out = target or work
    return ingest.import_into_tables(
        ingest.spread(t.day_documents), t.crime_description, t.jurisdiction, table_path(out, "crime"),
        table_path(out, "invalid_documents"), f"{work}/checked", year, positional, load or uuid.uuid4().hex)


def import_days_positional(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, target: str | None = None,
                           load: str | None = None) -> DataFrame:
    """:func:`import_days` reading header and fields by position, for files with renamed tags."""
    return import_days(spark, folder, year, target, load, positional=True)


def unresolved_document_labels(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = Tables(spark, folder)
    return ingest.unresolved_document_labels(ingest.spread(t.day_documents), t.crime_description, t.jurisdiction, year)


def repeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.repeated_documents(Tables(spark, folder).day_documents)


def document_arrival_lag(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return ingest.document_arrival_lag(ingest.spread(Tables(spark, folder).day_documents), year)


def import_batch_summary(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = Tables(spark, folder)
    return ingest.import_batch_summary(ingest.spread(t.day_documents), t.crime_description, t.jurisdiction, year)


# Repairs and nightly import: each publishes a new version of the tables in ``target`` ---------

def reconcile_imports(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Imported crimes whose number differs from what the processed day documents list."""
    t = Tables(spark, folder)
    return reconcile.reconcile_imports(t.day_documents, t.read("processed_documents"), t.crime, t.crime_description,
                                       t.jurisdiction, year)


def double_reported_crimes(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Crimes that a day document lists and a manual entry may have reported again."""
    t = Tables(spark, folder)
    return reconcile.double_reported_crimes(t.day_documents, t.crime_entries, t.crime_description, t.jurisdiction, year)


def reimport_days(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, target: str | None = None) -> DataFrame:
    """Replace each documented day's imported crimes by one clean import; return the repaired crime table.

    With ``target`` the same as ``folder``, its reports read the repaired table from then on.
    """
    work = run_dir(spark, "reimport_days")
    out = target or work
    t = opened(spark, folder, out)
    sources = reconcile.checked_sources(t.day_documents, t.read("processed_documents"), f"{work}/checked", year)
    repaired = reconcile.reimported(t.crime, sources, t.crime_description, t.jurisdiction)
    return publish(t, out, replaced={"crime": repaired}, outdated=("crime_day_counts",)).crime


def merge_duplicate_ids(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Give each label one id in the crime table and both dimensions; return the crime table."""
    out = target or run_dir(spark, "merge_duplicate_ids")
    t = opened(spark, folder, out)
    merged = merge_ids.merged_tables(t.crime, t.crime_description, t.jurisdiction)
    return publish(t, out, replaced=merged, outdated=("crime_day_counts",)).crime


def publish_crimes(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish the record as one clean, labelled table, ``labelled_crime``, and return it.

    It has a folder for each day, so a report on one day does not read the
    others.  Rows without a day go to ``undated_crime`` in the same version.
    """
    out = target or run_dir(spark, "publish_crimes")
    t = opened(spark, folder, out)
    labelled = normalize.labelled_crimes(t.crime, t.crime_description, t.jurisdiction)
    stored = publish(t, out, by={"labelled_crime": "date"}, replaced={
        "labelled_crime": normalize.clustered_by_date(labelled), "undated_crime": normalize.unreadable_crime_rows(t.crime)})
    return stored.read_stored_by("labelled_crime").select(*labelled.columns)


def daily_refresh(spark: SparkSession, folder: str, target: str | None = None, year: int = DEFAULT_YEAR) -> DataFrame:
    """Import the documents and entries that no earlier run has dealt with; return the touched days' counts.

    The first run for ``target`` starts from the tables in ``folder``, later ones from what it left.
    """
    work = run_dir(spark, "daily_refresh")
    out = target or work
    return refresh.daily_refresh(opened(spark, folder, out), out, f"{work}/staged", year)[1]


# Export --------------------------------------------------------------------------

def day_document_rows(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = Tables(spark, folder)
    return export.day_document_rows(t.crime, t.crime_description, t.jurisdiction, year)


def export_days(spark: SparkSession, folder: str, start: dt.date | None = None,
                end: dt.date | None = None, target: str | None = None) -> DataFrame:
    """Write a file to ``target`` for every day from ``start`` to ``end`` and return the documents in them.

    By default the whole record is exported.  Crimes with a character that XML
    cannot hold go to ``unwritable_crimes.parquet`` beside the files instead.
    """
    t = Tables(spark, folder)
    out = target or run_dir(spark, "export_days")
    days = export.recorded_range(t.crime, start, end)
    if days is None:
        return export.export_days(t.crime, t.crime_description, t.jurisdiction, start, end)
    export.write_days(t.crime, t.crime_description, t.jurisdiction, *days, out)
    rejected = export.exportable(t.crime, t.crime_description, t.jurisdiction, *days).where("NOT writable")
    (rejected.drop("writable").withColumn("exported_at", F.current_timestamp())
     .write.mode("append").parquet(table_path(out, "unwritable_crimes")))
    date = file_name_day(F.col("path"))
    return (read_day_document_files(spark, out).where(date.between(*map(F.lit, days)))
            .select(date.alias("date"), F.regexp_extract("path", "[^/]+$", 0).alias("file_name"), F.col("content").alias("xml")))


def export_import_roundtrip(spark: SparkSession, folder: str, start: dt.date = dt.date(DEFAULT_YEAR, 1, 1),
                            end: dt.date = dt.date(DEFAULT_YEAR, 12, 31)) -> DataFrame:
    t = Tables(spark, folder)
    return export.export_import_roundtrip(t.crime, t.crime_description, t.jurisdiction, start, end)
