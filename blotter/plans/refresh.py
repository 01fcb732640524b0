"""Nightly refresh: import what no earlier run has dealt with, and bring the reports of its days up to date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.counts import counted
from blotter.operators.dimensions import broadcast_small, with_description
from blotter.plans.entries import ENTRY_COLUMNS, accepted_crimes, check_entries, entry_results, unique_entries
from blotter.plans.ingest import check_documents, crime_elements, imported_rows, quarantine_rows
from blotter.schema import DEFAULT_YEAR
from blotter.sources.publish import publish
from blotter.sources.tables import Tables, as_stored_crimes
from blotter.sources.versions import is_stored

# Loads after which their partial counts are added up into one.
MERGED_LOADS = 30

COUNT_KEYS = ("day", "borough", "crime_description_id")


def unlisted(rows: DataFrame, ledger: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not in ``ledger``.

    Only keys are shuffled to find them, since the ledger grows with all
    history and the rows may hold whole documents; the few new keys then select them.
    """
    new = rows.select(key).join(ledger.select(key), key, "left_anti").distinct()
    return rows.join(broadcast_small(new), key, "left_semi")


def day_counts(crimes: DataFrame) -> DataFrame:
    """``day, borough, crime_description_id, n``: counts that can be added to those of other rows."""
    return counted(crimes, *COUNT_KEYS[1:]).groupBy(*COUNT_KEYS).agg(F.sum("n").alias("n"))


def daily_counts_report(counts: DataFrame, descriptions: DataFrame) -> DataFrame:
    """``date, borough, description, n`` from the partial counts of any number of loads."""
    return (with_description(counts, descriptions).groupBy(F.col("day").alias("date"), "borough", "description")
            .agg(F.sum("n").alias("n")))


def daily_refresh(tables: Tables, target: str, work_path: str, year: int = DEFAULT_YEAR,
                  run_at: dt.datetime | None = None) -> tuple[Tables, DataFrame]:
    """Import new documents and entries; return the tables after it and the daily counts of the touched days.

    New is what ``processed_documents`` and ``processed_entries`` do not list,
    whenever it arrived.  The crimes, both lists, the rejected documents and
    entries and the counts per day are published as one version of ``target``:
    started again after a failure, or with nothing new, a run adds nothing twice.

    ``crime_day_counts`` holds partial counts of each load, which the report
    adds up.  It is counted over the whole crime table once, by the first run.
    """
    spark = tables.spark
    now = F.lit((run_at or dt.datetime.now(dt.timezone.utc)).isoformat()).cast("timestamp")

    def staged(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work_path}/{name}")
        return spark.read.parquet(f"{work_path}/{name}")

    docs = unlisted(tables.day_documents, tables.read("processed_documents"), "path")
    docs = staged(check_documents(docs.repartition(spark.sparkContext.defaultParallelism), year).drop("content"), "documents")
    entries = staged(check_entries(unique_entries(
        unlisted(tables.crime_entries, tables.read("processed_entries"), "entry_id"))), "entries")
    imported = imported_rows(crime_elements(docs), tables.crime_description, tables.jurisdiction).drop("path")
    crimes = staged(as_stored_crimes(imported.unionByName(accepted_crimes(entry_results(entries)))), "crimes")

    counts = day_counts(crimes)
    replaced, known = {}, tables.paths("crime_day_counts")
    if not is_stored(spark, known[0]):
        replaced = {"crime_day_counts": day_counts(tables.crime.unionByName(crimes))}
    elif len(known) >= MERGED_LOADS:
        replaced = {"crime_day_counts": tables.read("crime_day_counts").unionByName(counts)
                    .groupBy(*COUNT_KEYS).agg(F.sum("n").alias("n"))}
    if not (docs.isEmpty() and entries.isEmpty()):
        tables = publish(tables, target, replaced=replaced, added={
            "crime": crimes,
            "processed_documents": docs.select("path", now.alias("processed_at")),
            "processed_entries": entries.select("entry_id", now.alias("processed_at")),
            "invalid_documents": quarantine_rows(docs),
            "rejected_entries": entries.where("reject_reason IS NOT NULL").select(*ENTRY_COLUMNS, "reject_reason"),
        } | ({} if replaced else {"crime_day_counts": counts}))
        counts = tables.read("crime_day_counts")
    touched = broadcast_small(day_counts(crimes).select("day").distinct())
    return tables, daily_counts_report(counts.join(touched, "day", "left_semi"), tables.crime_description)
