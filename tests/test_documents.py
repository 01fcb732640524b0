import collections
import datetime as dt

import pytest

import brute
from blotter.plans import export
from blotter.schema import DAY_DOCUMENTS
from blotter.sources.documents import read_day_document_files
from fixtures import bag, crimes, descriptions, jurisdictions, rows_of

D = dt.date
DECL = '<?xml version="1.0" encoding="UTF-8" standalone="no"?>\n'


def crime_xml(borough="BRONX", desc="BURGLARY", spec="RESIDENCE", juris="TRANSIT POLICE"):
    return (f"<crime><borough>{borough}</borough><desc_crime>{desc}</desc_crime>"
            f"<desc_specificity>{spec}</desc_specificity><jurisdiction>{juris}</jurisdiction></crime>")


def doc(body, header="<date><jour>07</jour><mois>03</mois></date>", root="resultats", decl=DECL):
    return f"{decl}<{root}>{header}{body}</{root}>"


def frame(spark, docs):
    now = dt.datetime(2012, 3, 8)
    return spark.createDataFrame([(p, c, now) for p, c in docs], DAY_DOCUMENTS)


def test_export_of_empty_day_is_header_only(spark):
    out = export.export_days(crimes(spark), descriptions(spark), jurisdictions(spark),
                             D(2012, 1, 14), D(2012, 1, 15))
    rows = {r.date: r for r in out.collect()}
    assert rows[D(2012, 1, 14)].file_name == "NYP_01_14_2012.xml"
    assert "<crime>" not in rows[D(2012, 1, 14)].xml
    assert rows[D(2012, 1, 15)].xml.count("<crime>") == 6
    assert brute.check(rows[D(2012, 1, 14)].xml) == (None, D(2012, 1, 14), 0)


def test_round_trip_on_golden_rows(spark):
    out = export.export_import_roundtrip(crimes(spark), descriptions(spark), jurisdictions(spark),
                                         D(2012, 1, 1), D(2012, 12, 31))
    assert out.count() == 0


def test_round_trip_reports_merged_ids(spark):
    # Made-up dimension with one label pair under two ids.
    d = descriptions(spark, [(1, "GRAND LARCENY", "FROM PERSON"), (61, "GRAND LARCENY", "FROM PERSON")])
    c = crimes(spark, [(2, "01/15/2012", "BROOKLYN", 61, 1), (1, "01/15/2012", "BROOKLYN", 1, 1)])
    out = bag(export.export_import_roundtrip(c, d, jurisdictions(spark), D(2012, 1, 1), D(2012, 12, 31)))
    assert out == [(D(2012, 1, 15), "BROOKLYN", 1, 1, 1, 3), (D(2012, 1, 15), "BROOKLYN", 61, 1, 2, 0)]


def test_day_files_replace_earlier_file(spark, scratch):
    c, d, j = crimes(spark), descriptions(spark), jurisdictions(spark)
    folder = f"{scratch}/days"
    export.write_day_files(export.export_days(c, d, j, D(2012, 1, 15), D(2012, 1, 16)), folder)
    export.write_day_files(export.export_days(c.limit(0), d, j, D(2012, 1, 15), D(2012, 1, 15)), folder)
    back = {r.path.split("/")[-1]: r.content for r in read_day_document_files(spark, folder).collect()}
    assert sorted(back) == ["NYP_01_15_2012.xml", "NYP_01_16_2012.xml"]
    assert "<crime>" not in back["NYP_01_15_2012.xml"]


def test_text_that_xml_cannot_hold_is_left_out(spark):
    # Made-up boroughs: control characters and a non-character, beside text that only needs escaping.
    good = ["<&>\r\n\t", " \x85]]>", None]
    rows = [(2, "01/15/2012", text, 1, 1) for text in ["a\x00", "\x0b", "\uffff", *good]]
    c, d, j = crimes(spark, rows), descriptions(spark), jurisdictions(spark)
    out = export.export_days(c, d, j, D(2012, 1, 15), D(2012, 1, 15)).first()
    assert [row[2] for row in brute.elements(out.xml)] == ["", "", " \x85]]>", " \x85]]>", "<&>\r\n\t", "<&>\r\n\t"]
    lost = {r.borough: (r.n_exported, r.n_imported)
            for r in export.export_import_roundtrip(c, d, j, D(2012, 1, 1), D(2012, 12, 31)).collect()}
    assert lost == {"a\x00": (2, 0), "\x0b": (2, 0), "\uffff": (2, 0), None: (2, 0), "": (0, 2)}


def test_streamed_days_equal_rendered_ones(spark, scratch):
    c, d, j = crimes(spark, [(2500, "01/15/2012", "BRONX", 1, 1), (1, "1/15/2012", "BRONX", 1, 1),
                             (3, "01/17/2012", None, 3, 2)]), descriptions(spark), jurisdictions(spark)
    days = D(2012, 1, 15), D(2012, 1, 17)
    export.write_days(c, d, j, *days, f"{scratch}/days")
    back = {r.path.split("/")[-1]: r.content for r in read_day_document_files(spark, f"{scratch}/days").collect()}
    assert back == {r.file_name: r.xml for r in export.export_days(c, d, j, *days).collect()}
    assert len(brute.elements(back["NYP_01_15_2012.xml"])) == 2501


def test_failed_export_leaves_earlier_files(spark, scratch):
    import os

    from pyspark.errors import PySparkException
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([("a.xml", "old"), ("b.xml", "old")], "file_name string, xml string")
    export.write_day_files(rows, f"{scratch}/days")
    stop = F.when(F.col("file_name") == "b.xml", F.raise_error(F.lit("stopped"))).otherwise("new")
    with pytest.raises(PySparkException):
        export.write_day_files(rows.withColumn("xml", stop), f"{scratch}/days")
    assert sorted(os.listdir(f"{scratch}/days")) == ["a.xml", "b.xml"]
    assert {r.content for r in read_day_document_files(spark, f"{scratch}/days").collect()} == {"old"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_round_trip_agrees_with_label_mapping(spark, data_dir, folder):
    """Changed groups follow from the lookups alone: ids sharing labels fold
    into the lowest one and a NULL borough comes back as the empty string."""
    from pyspark.sql import functions as F

    from blotter.functions.dates import parse_day_text

    path = f"{data_dir}/{folder}"
    c = spark.read.parquet(f"{path}/crime.parquet")
    d = spark.read.parquet(f"{path}/crime_description.parquet")
    j = spark.read.parquet(f"{path}/jurisdiction.parquet")
    lowest_d, lowest_j = {}, {}
    for r in sorted(d.collect(), key=lambda r: r.id):
        lowest_d.setdefault((r.description, r.desc_specificity), r.id)
    d_map = {r.id: lowest_d[(r.description, r.desc_specificity)] for r in d.collect()}
    for r in sorted(j.collect(), key=lambda r: r.id):
        lowest_j.setdefault(r.name, r.id)
    j_map = {r.id: lowest_j[r.name] for r in j.collect()}
    rows = (c.select(parse_day_text(F.col("date")).alias("day"), "borough", "crime_description_id", "jurisdiction_id")
            .where("day >= DATE'2012-01-01' AND day <= DATE'2012-12-31'").collect())
    exported, imported = collections.Counter(), collections.Counter()
    for day, borough, i, k in rows:
        if i in d_map and k in j_map:
            exported[(day, borough, i, k)] += 1
            imported[(day, "" if borough is None else borough, d_map[i], j_map[k])] += 1
    want = {(*key, exported[key], imported[key]) for key in set(exported) | set(imported)
            if exported[key] != imported[key]}
    got = set(rows_of(export.export_import_roundtrip(c, d, j, D(2012, 1, 1), D(2012, 12, 31))))
    assert got == want


def test_whole_record_export_reads_back(spark, data_dir):
    from pyspark.sql import functions as F

    from blotter.functions.dates import parse_day_text

    path = f"{data_dir}/sf0.01"
    c = spark.read.parquet(f"{path}/crime.parquet")
    d = spark.read.parquet(f"{path}/crime_description.parquet")
    j = spark.read.parquet(f"{path}/jurisdiction.parquet")
    out = export.export_days(c, d, j).collect()
    days = c.select(parse_day_text(F.col("date")).alias("day")).where("day IS NOT NULL")
    lo, hi = days.agg(F.min("day"), F.max("day")).first()
    assert len({r.date for r in out}) == len(out)
    assert len(out) == (hi - lo).days + 1
    labelled = collections.Counter(
        r.day for r in c.select(parse_day_text(F.col("date")).alias("day"), "crime_description_id", "jurisdiction_id")
        .join(d.selectExpr("id AS crime_description_id"), "crime_description_id")
        .join(j.selectExpr("id AS jurisdiction_id"), "jurisdiction_id").where("day IS NOT NULL").collect())
    for r in out:
        assert brute.check(r.xml, r.date.year) == (None, r.date, labelled[r.date])
        assert r.file_name == f"NYP_{r.date:%m_%d_%Y}.xml"
