"""Imported crimes against the day documents they came from.

An import appends its rows, so a file imported twice, in part or never shows
only when the stored rows are compared with what the documents list.  Rows are
compared and replaced as multisets, because equal rows are separate crimes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import in_year, with_day
from blotter.operators.counts import counted
from blotter.operators.dimensions import broadcast_small, with_description, with_jurisdiction
from blotter.plans.entries import accepted_crimes, insert_crimes
from blotter.plans.ingest import check_documents, crime_elements, imported_rows, spread
from blotter.schema import CRIME, DEFAULT_YEAR, IMPORT_COORDS
from blotter.sources.tables import as_stored_crimes

KEYS = ("date", "borough", "crime_description_id", "jurisdiction_id")


def from_import() -> Column:
    """True for crime rows with the coordinates that document imports write."""
    return ((F.col("coord_x") == IMPORT_COORDS[0]) & (F.col("coord_y") == IMPORT_COORDS[1])).eqNullSafe(True)


def different_documents(docs: DataFrame) -> DataFrame:
    """One document for each different content."""
    return (docs.withColumns({"digest": F.sha2("content", 256), "size": F.length("content")})
            .dropDuplicates(["digest", "size"]).drop("digest", "size"))


def processed_sources(docs: DataFrame, processed: DataFrame) -> DataFrame:
    """The documents whose path is listed in ``processed``, one for each different content."""
    return different_documents(docs.join(broadcast_small(processed.select("path").distinct()), "path", "left_semi"))


def reconcile_imports(docs: DataFrame, processed: DataFrame, crimes: DataFrame, descriptions: DataFrame,
                      jurisdictions: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``date, borough, crime_description_id, jurisdiction_id, n_listed, n_stored`` for each group that differs.

    ``n_listed`` counts the crimes that the valid processed documents of
    ``year`` list, ``n_stored`` the stored rows that an import wrote.  Twice the
    listed number points to a file imported twice, 0 to one never imported.
    """
    elements = crime_elements(check_documents(processed_sources(spread(docs), processed), year))
    listed = imported_rows(elements, descriptions, jurisdictions).groupBy(*KEYS).agg(F.count("*").alias("n_listed"))
    stored = (counted(crimes.where(from_import()), *KEYS[1:]).where(in_year(F.col("day"), year))
              .withColumnsRenamed({"day": "date", "n": "n_stored"}))
    both = listed.unionByName(stored, allowMissingColumns=True).groupBy(*KEYS).agg(
        *(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("n_listed", "n_stored")))
    return both.where("n_listed != n_stored")


def double_reported_crimes(docs: DataFrame, entries: DataFrame, descriptions: DataFrame, jurisdictions: DataFrame,
                           year: int = DEFAULT_YEAR) -> DataFrame:
    """``date, borough, description, desc_specificity, jurisdiction, n_listed, n_entered`` for likely double reports.

    These are crimes of one day, borough and labels of which a day document
    lists some and accepted entries keyed in others.  Each is counted by its
    labels first, so a frequent crime costs the join no more than a rare one.
    """
    labels = ["date", "borough", "description", "desc_specificity", "jurisdiction"]
    listed = (crime_elements(check_documents(different_documents(spread(docs)), year))
              .withColumnRenamed("desc_crime", "description").groupBy(*labels).agg(F.count("*").alias("n_listed")))
    keyed = accepted_crimes(insert_crimes(entries)).groupBy("date", "borough", *KEYS[2:]).agg(F.count("*").alias("n"))
    entered = (with_jurisdiction(with_description(keyed, descriptions), jurisdictions)
               .groupBy(*labels).agg(F.sum("n").alias("n_entered")))
    both = listed.join(entered, [listed[name].eqNullSafe(entered[name]) for name in labels])
    return both.select(*(listed[name] for name in labels), "n_listed", "n_entered")


def checked_sources(docs: DataFrame, processed: DataFrame, work_path: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The processed documents after their check, written to ``work_path`` so that each is parsed once."""
    check_documents(processed_sources(spread(docs), processed), year).drop("content").write.parquet(work_path)
    return docs.sparkSession.read.parquet(work_path)


def reimported(crimes: DataFrame, sources: DataFrame, descriptions: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """The crime table with the imported rows of each documented day replaced by one clean import.

    ``sources`` are the documents of :func:`checked_sources`.  All other rows
    stay as they are, and so does an imported row whose day no source covers.
    """
    # At most a year's days, as a document's header has no year of its own.
    covered = F.broadcast(sources.where("reason IS NULL").select(F.col("header_date").alias("day")).distinct())
    columns = [field.name for field in CRIME.fields]
    dated = with_day(crimes.select(*columns))
    kept = dated.join(covered, from_import() & (dated["day"] == covered["day"]), "left_anti").select(*columns)
    clean = imported_rows(crime_elements(sources), descriptions, jurisdictions)
    return kept.unionByName(as_stored_crimes(clean))
