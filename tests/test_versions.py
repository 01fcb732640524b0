"""Jobs that change the stored tables: all in one step, repeatable, and as hand-worked cases say."""

import collections
import datetime as dt
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import brute
from blotter import jobs
from blotter.plans.refresh import daily_counts_report
from blotter.schema import CRIME, CRIME_ENTRIES, DAY_DOCUMENTS, IMPORT_COORDS
from blotter.sources.publish import publish
from blotter.sources.tables import Tables
from fixtures import descriptions, jurisdictions
from test_plans import plan_of

NIGHT = dt.datetime(2012, 3, 2, 2)


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def crime_xml(borough, desc, spec="FROM PERSON"):
    return (f"<crime><borough>{borough}</borough><desc_crime>{desc}</desc_crime><desc_specificity>{spec}"
            "</desc_specificity><jurisdiction>CITY POLICE</jurisdiction></crime>")


def document(day, *crimes):
    return f"<resultats><date><jour>{day}</jour><mois>01</mois></date>{''.join(crimes)}</resultats>"


# Documents and entries made up for the test.  The first document was sent again under another name.
BRONX_ROBBERY = crime_xml("BRONX", "ROBBERY")
DOCUMENTS = {
    "a.xml": document(10, BRONX_ROBBERY, BRONX_ROBBERY),
    "resent/a.xml": document(10, BRONX_ROBBERY, BRONX_ROBBERY),
    "b.xml": document(11),
    "c.xml": document(12, crime_xml("QUEENS", "GRAND LARCENY")),
    "bad.xml": "<resultats>",
    "new.xml": document(13, crime_xml("QUEENS", "ARSON")),
}
PROCESSED = ["a.xml", "resent/a.xml", "b.xml", "c.xml", "bad.xml"]
IMPORTED = [
    (4, "1/10/2012", "BRONX", 3, 1),  # imported twice, once under each name
    (1, "01/11/2012", "BRONX", 3, 1),  # that day's document lists nothing
    (1, "01/14/2012", "BRONX", 3, 1),  # no document covers the day
]


@pytest.fixture()
def folder(spark, scratch):
    """Tables of one folder; the crime table holds imported rows and one row each of other origins."""
    rows = [(day, borough, *IMPORT_COORDS, desc, juris) for n, day, borough, desc, juris in IMPORTED for _ in range(n)]
    rows += [("01/10/2012", "BRONX", 5, 7, 3, 1), ("01/10/2012", None, None, None, 99, -1), ("?", "BRONX", *IMPORT_COORDS, 3, 1)]
    tables = {
        "crime": spark.createDataFrame(rows, CRIME),
        "crime_description": descriptions(spark), "jurisdiction": jurisdictions(spark),
        "day_documents": spark.createDataFrame([(p, c, NIGHT) for p, c in DOCUMENTS.items()], DAY_DOCUMENTS),
        "processed_documents": spark.createDataFrame([(p, NIGHT) for p in PROCESSED], "path string, processed_at timestamp"),
        "crime_entries": spark.createDataFrame(
            [(1, NIGHT, "01/10/2012", "1", "1", "1")] + [(2, NIGHT, "01/13/2012", "4", "3", "1")] * 2
            + [(3, NIGHT, "01/13/2012", "9", "3", "1")], CRIME_ENTRIES),
        "processed_entries": spark.createDataFrame([(1, NIGHT)], "entry_id long, processed_at timestamp"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_reconciled_groups(spark, folder):
    found = {tuple(r) for r in jobs.reconcile_imports(spark, folder).collect()}
    day = dt.date
    assert found == {(day(2012, 1, 10), "BRONX", 3, 1, 2, 4), (day(2012, 1, 11), "BRONX", 3, 1, 0, 1),
                     (day(2012, 1, 12), "QUEENS", 1, 1, 1, 0), (day(2012, 1, 14), "BRONX", 3, 1, 0, 1)}


def test_repaired_table_replaces_the_stored_one(spark, folder):
    before = bag(Tables(spark, folder).crime)
    repaired = bag(jobs.reimport_days(spark, folder, target=folder))
    bronx = ("01/10/2012", "BRONX", *IMPORT_COORDS, 3, 1)
    want = before - collections.Counter({("1/10/2012", *bronx[1:]): 4, ("01/11/2012", *bronx[1:]): 1})
    assert repaired == want + collections.Counter({bronx: 2, ("01/12/2012", "QUEENS", *IMPORT_COORDS, 1, 1): 1})
    assert bag(Tables(spark, folder).crime) == repaired
    assert bag(jobs.reimport_days(spark, folder, target=folder)) == repaired
    # What remains to be reconciled is what no document covers.
    assert [r.date.day for r in jobs.reconcile_imports(spark, folder).collect()] == [14]


def test_a_failed_change_leaves_all_tables(spark, folder):
    tables = Tables(spark, folder)
    broken = tables.jurisdiction.withColumn("id", F.raise_error(F.lit("stopped")).cast("int"))
    with pytest.raises(PySparkException):
        publish(tables, folder, replaced={"crime": tables.crime.limit(1), "jurisdiction": broken})
    assert Tables(spark, folder).version.number == 0
    assert bag(Tables(spark, folder).crime) == bag(tables.crime)
    publish(tables, folder, replaced={"crime": tables.crime.limit(1)})
    assert Tables(spark, folder).crime.count() == 1
    with pytest.raises(RuntimeError):  # the first reader has not seen that change
        publish(tables, folder, replaced={"crime": tables.crime.limit(2)})


def test_merged_ids_keep_the_counts_of_labels(spark, data_dir, scratch):
    source = f"{data_dir}/odd"
    before = bag(jobs.daily_counts_all_days(spark, source))
    merged = bag(jobs.merge_duplicate_ids(spark, source, target=scratch))
    assert bag(jobs.daily_counts_all_days(spark, scratch)) == before
    assert jobs.duplicate_dimension_labels(spark, scratch).count() == 0
    assert bag(jobs.merge_duplicate_ids(spark, source, target=scratch)) == merged
    assert jobs.duplicate_dimension_labels(spark, source).count() > 0


def test_refresh_imports_what_is_not_listed(spark, folder, scratch):
    store = f"{scratch}/store"
    before = bag(Tables(spark, folder).crime)
    day = dt.date(2012, 1, 13)
    report = bag(jobs.daily_refresh(spark, folder, target=store))
    assert report == {(day, "QUEENS", "ROBBERY", 1): 1}  # ARSON has no id
    new = bag(Tables(spark, store).crime) - before
    assert new == {("01/13/2012", "QUEENS", *IMPORT_COORDS, -1, 1): 1, ("01/13/2012", "QUEENS", 123, 456, 3, 1): 1}
    assert [r.entry_id for r in Tables(spark, store).read("rejected_entries").collect()] == [3]
    assert jobs.daily_refresh(spark, folder, target=store).count() == 0
    assert Tables(spark, store).version.number == 1
    # A document of an earlier day that arrives late; it is the only new one.
    late = [("late.xml", document(10, BRONX_ROBBERY), NIGHT)]
    spark.createDataFrame(late, DAY_DOCUMENTS).write.mode("append").parquet(f"{folder}/day_documents.parquet")
    report = bag(jobs.daily_refresh(spark, folder, target=store))
    assert report == {(dt.date(2012, 1, 10), "BRONX", "ROBBERY", 6): 1}
    tables = Tables(spark, store)
    added_up = daily_counts_report(tables.read("crime_day_counts"), tables.crime_description)
    assert bag(added_up) == bag(jobs.daily_counts_all_days(spark, store))
    assert bag(Tables(spark, folder).crime) == before


def test_published_day_is_read_alone(spark, data_dir, scratch):
    out = jobs.publish_crimes(spark, f"{data_dir}/odd", target=scratch)
    per_day = out.groupBy("date").agg(F.count("*").alias("n"))
    assert bag(per_day) == bag(jobs.crimes_per_day(spark, f"{data_dir}/odd"))
    undated = Tables(spark, scratch).read("undated_crime").count()
    assert out.count() + undated == Tables(spark, f"{data_dir}/odd").crime.count()
    one = out.where(F.col("date") == dt.date(2012, 5, 6))
    assert "PartitionFilters: [isnotnull(date" in plan_of(one)
    assert {r.file.split("/")[-2] for r in one.select(F.input_file_name().alias("file")).collect()} == {"date=2012-05-06"}


def test_double_reports(spark, folder):
    # The new document lists an arson, which no entry does; add the robbery that entry 2 reports.
    twice = [("d.xml", document(13, crime_xml("QUEENS", "ROBBERY"), crime_xml("QUEENS", "ROBBERY")), NIGHT)]
    spark.createDataFrame(twice, DAY_DOCUMENTS).write.mode("append").parquet(f"{folder}/day_documents.parquet")
    assert bag(jobs.double_reported_crimes(spark, folder)) == {
        (dt.date(2012, 1, 13), "QUEENS", "ROBBERY", "FROM PERSON", "CITY POLICE", 2, 1): 1}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_reimport_of_given_tables(spark, data_dir, name):
    """Against a plain-Python reading of the processed documents."""
    tables = Tables(spark, f"{data_dir}/{name}")
    listed = {r.path for r in tables.read("processed_documents").collect()}
    contents = {r.content for r in tables.day_documents.collect() if r.path in listed}
    days, lowest = set(), {}
    for row in tables.crime_description.collect():
        key = (row.description, row.desc_specificity)
        lowest[key] = min(row.id, lowest.get(key, row.id))
    names = {}
    for row in tables.jurisdiction.collect():
        names[row.name] = min(row.id, names.get(row.name, row.id))
    want = collections.Counter()
    for content in contents:
        reason, header, _ = brute.check(content)
        if reason is None:
            days.add(header)
        for _, day, borough, desc, spec, juris in brute.elements(content):
            want[(day.strftime("%m/%d/%Y"), borough, *IMPORT_COORDS, lowest.get((desc, spec), -1), names.get(juris, -1))] += 1
    for row in tables.crime.select(*CRIME.names).collect():
        month, _, rest = (row.date or "").strip(" ").partition("/")
        day, _, year = rest.partition("/")
        covered = year == "2012" and month.isdecimal() and day.isdecimal() and any(
            (d.month, d.day) == (int(month), int(day)) for d in days) and len(month) < 3 and len(day) < 3
        if not (covered and (row.coord_x, row.coord_y) == IMPORT_COORDS):
            want[tuple(row)] += 1
    assert bag(jobs.reimport_days(spark, f"{data_dir}/{name}")) == want
