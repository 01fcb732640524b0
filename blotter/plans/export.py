"""Export of daily reports as XML day documents, and the export/import round trip.

Each distinct crime of a day is rendered once with ``to_xml`` and carries its
count.  Sorted, these parts make up the day's document, which is streamed into
a file.  Days without crimes come from a calendar and are header-only documents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.dates import calendar_days, file_name_of, in_range, in_year, near_range, year_range
from blotter.functions.documents import DOCUMENT_END, crime_element, document_start, is_writable
from blotter.operators.counts import counted
from blotter.operators.dimensions import with_description, with_jurisdiction
from blotter.plans.ingest import import_days
from blotter.schema import CRIME_FIELDS, DEFAULT_YEAR, DOCUMENT_CRIME
from blotter.sources.text_files import write_text_files

# The columns of a labelled crime that fill its four document fields.
LABELS = ("borough", "description", "desc_specificity", "jurisdiction")

# Crimes of a document in the round trip, about 100 KB.
CRIMES_PER_DOCUMENT = 500


def labelled_counts(crimes: DataFrame, descriptions: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """``day, borough, ids, labels, n``: crimes with a day whose both ids exist.

    Identical crimes (same day text, borough and ids) are counted once and
    carry their count ``n``, so the joins and the gathering per day see one
    row per distinct crime instead of one per incident.
    """
    rows = counted(crimes, "borough", "crime_description_id", "jurisdiction_id")
    return with_jurisdiction(with_description(rows, descriptions), jurisdictions)


def _documents(rows: DataFrame) -> DataFrame:
    """``date, crimes``: one row per day, crimes sorted by their four fields, NULL first.

    Each distinct crime is gathered with its count and repeated back inside
    the day's list, so repeats are kept.
    """
    item = F.struct(F.col("borough"), F.col("description").alias("desc_crime"),
                    F.col("desc_specificity"), F.col("jurisdiction"))
    grouped = rows.groupBy(F.col("day").alias("date")).agg(
        F.collect_list(F.struct(item.alias("crime"), F.col("n").cast("int").alias("n"))).alias("items"))
    expanded = F.flatten(F.transform("items", lambda x: F.array_repeat(x["crime"], x["n"])))
    return grouped.select("date", F.sort_array(expanded).alias("crimes"))


def day_document_rows(crimes: DataFrame, descriptions: DataFrame, jurisdictions: DataFrame,
                      year: int = DEFAULT_YEAR) -> DataFrame:
    """``date, jour, mois, crimes``: the structured form of each day document of ``year``."""
    first, after = year_range(year)
    rows = labelled_counts(near_range(crimes, first, after - dt.timedelta(days=1)), descriptions, jurisdictions)
    rows = rows.where(in_year(F.col("day"), year))
    return _documents(rows).select("date", F.date_format("date", "dd").alias("jour"),
                                   F.date_format("date", "MM").alias("mois"), "crimes")


def recorded_range(crimes: DataFrame, start: dt.date | None, end: dt.date | None) -> tuple[dt.date, dt.date] | None:
    """``start`` and ``end``; a missing one is the first or last day on record.  None without any day."""
    if start is None or end is None:
        first, last = counted(crimes).agg(F.min("day"), F.max("day")).first()
        start, end = start or first, end or last
    return (start, end) if start and end and start <= end else None


def exportable(crimes: DataFrame, descriptions: DataFrame, jurisdictions: DataFrame,
               start: dt.date, end: dt.date) -> DataFrame:
    """Labelled crimes from ``start`` to ``end`` inclusive, with ``writable``: whether XML can hold their texts."""
    rows = labelled_counts(near_range(crimes, start, end), descriptions, jurisdictions)
    return rows.where(in_range(F.col("day"), start, end + dt.timedelta(days=1))).withColumn(
        "writable", is_writable(*(F.col(name) for name in LABELS)))


def document_parts(crimes: DataFrame, descriptions: DataFrame, jurisdictions: DataFrame,
                   start: dt.date, end: dt.date) -> DataFrame:
    """``date, place, text, n``: the texts that, each ``n`` times and in order of ``place``, make up each day's document.

    Equal crimes are one part, so the parts of a day are few however many
    crimes it has.  Crimes that XML cannot hold are left out.
    """
    day = F.col("date")
    crime = F.struct(*(F.col(label).alias(name) for label, name in zip(LABELS, CRIME_FIELDS)))
    nothing = F.lit(None).cast(DOCUMENT_CRIME)

    def place(section: int, item: Column) -> Column:
        return F.struct(F.lit(section).alias("section"), item.alias("crime"))

    frame = F.array(*(F.struct(place(section, nothing).alias("place"), text.alias("text"), F.lit(1).cast("long").alias("n"))
                      for section, text in ((0, document_start(day)), (2, F.lit(DOCUMENT_END)))))
    items = exportable(crimes, descriptions, jurisdictions, start, end).where("writable").select(
        F.col("day").alias("date"), place(1, crime).alias("place"), crime_element(crime).alias("text"), "n")
    return calendar_days(crimes.sparkSession, start, end).select("date", F.inline(frame)).unionByName(items)


def export_days(crimes: DataFrame, descriptions: DataFrame, jurisdictions: DataFrame,
                start: dt.date | None = None, end: dt.date | None = None,
                crimes_per_document: int | None = None) -> DataFrame:
    """``date, file_name, xml`` for every day from ``start`` to ``end`` inclusive.

    A missing bound is the first or last day on record.  Each document is one
    value; :func:`write_days` writes documents of any size.  A day with more
    than ``crimes_per_document`` crimes has several documents, with numbered names.
    """
    days = recorded_range(crimes, start, end)
    parts = document_parts(crimes, descriptions, jurisdictions, *(days or (dt.date.min, dt.date.min)))
    texts = F.transform(F.sort_array(F.collect_list(F.struct("place", "text", F.col("n").cast("int").alias("n")))),
                        lambda part: F.repeat(part["text"], part["n"]))
    parts = parts.where(F.lit(days is not None))
    if crimes_per_document is None:
        return parts.groupBy("date").agg(F.array_join(texts, "").alias("xml")).select(
            "date", file_name_of(F.col("date")).alias("file_name"), "xml")
    # The texts are short until they are repeated, so their size does not tell how many tasks they need.
    tasks = int(crimes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = split_days(parts, crimes_per_document).repartition(tasks, "date", "number")
    name = file_name_of(F.col("date"))
    return numbered.groupBy("date", "number").agg(F.array_join(texts, "").alias("xml")).select(
        "date", F.when(F.col("number") == 0, name).otherwise(
            F.concat(F.regexp_replace(name, "[.]xml$", "-"), F.col("number") + 1, F.lit(".xml"))).alias("file_name"), "xml")


def split_days(parts: DataFrame, crimes_per_document: int) -> DataFrame:
    """``document_parts`` with the ``number`` of the document, from 0, that each part goes to.

    Crimes fill one document after another, copies of a crime too; every document has a start and an end.
    """
    is_crime = F.col("place.section") == 1
    crimes = F.when(is_crime, F.col("n")).otherwise(0)
    day = Window.partitionBy("date")
    before = F.sum(crimes).over(day.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - crimes
    placed = parts.select("*", F.when(is_crime, before).otherwise(0).alias("first"),
                          F.when(is_crime, before + F.col("n")).otherwise(F.greatest(F.sum(crimes).over(day), F.lit(1))).alias("after"))
    size = F.lit(crimes_per_document)
    number = F.explode(F.sequence(F.floor(F.col("first") / size), F.floor((F.col("after") - 1) / size)))
    here = F.least("after", (F.col("number") + 1) * size) - F.greatest("first", F.col("number") * size)
    return placed.withColumn("number", number).select(
        "date", "number", "place", "text", F.when(is_crime, here).otherwise(1).alias("n"))


def write_days(crimes: DataFrame, descriptions: DataFrame, jurisdictions: DataFrame,
               start: dt.date, end: dt.date, folder: str) -> None:
    """Write the document of each day from ``start`` to ``end`` to ``folder``, replacing an earlier export of that day.

    A task streams the sorted parts of a day into its file.
    """
    parts = document_parts(crimes, descriptions, jurisdictions, start, end)
    ordered = parts.repartition("date").sortWithinPartitions("date", "place")
    write_text_files(ordered.withColumn("file_name", file_name_of(F.col("date"))), folder)


def write_day_files(exported: DataFrame, folder: str) -> None:
    """Write rendered documents (``file_name, xml``) to ``folder``, replacing earlier files of those names.

    Read them back with ``read_day_document_files``.
    """
    write_text_files(exported.select("file_name", F.col("xml").alias("text"), F.lit(1).alias("n")), folder)


def export_import_roundtrip(crimes: DataFrame, descriptions: DataFrame, jurisdictions: DataFrame,
                            start: dt.date, end: dt.date) -> DataFrame:
    """``date, borough, crime_description_id, jurisdiction_id, n_exported, n_imported``
    for every group whose count changed between export and re-import.

    The exported documents are parsed back by the import code itself, labels
    are resolved to the lowest matching id, and the two sides are compared by
    one grouped count over their union (NULL keys group together).  Long days are
    exported as several documents, since parsing one takes time that grows with
    the square of its crimes.
    """
    if start.year != end.year:
        raise ValueError("the round trip covers dates within one year")
    keys = ["date", "borough", "crime_description_id", "jurisdiction_id"]
    exported = (exportable(crimes, descriptions, jurisdictions, start, end)
                .select(F.col("day").alias("date"), "borough", "crime_description_id", "jurisdiction_id",
                        F.col("n").alias("e"), F.lit(0).cast("long").alias("i")))
    documents = export_days(crimes, descriptions, jurisdictions, start, end, CRIMES_PER_DOCUMENT).select(
        F.col("file_name").alias("path"), F.col("xml").alias("content"),
        F.current_timestamp().alias("modified_at"))
    imported = import_days(documents, descriptions, jurisdictions, start.year).select(
        *keys, F.lit(0).cast("long").alias("e"), F.lit(1).cast("long").alias("i"))
    counts = exported.unionByName(imported).groupBy(*keys).agg(
        F.sum("e").cast("long").alias("n_exported"), F.sum("i").cast("long").alias("n_imported"))
    return counts.where(F.col("n_exported") != F.col("n_imported"))
