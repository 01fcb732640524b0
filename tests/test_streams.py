"""Streams over landing folders: restarts neither lose nor repeat input."""

import collections
import datetime as dt

from pyspark.sql import functions as F

from blotter.operators import counts, reports
from blotter.schema import CRIME, CRIME_ENTRIES
from blotter.sources.tables import append_crimes, read_table
from blotter.streaming import counts as live
from blotter.streaming import ingest as stream_ingest
from blotter.streaming.sinks import parquet_stream, read_batches, read_latest_batch, write_batch, write_load
from fixtures import crimes, descriptions, jurisdictions


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def land(df, folder, parts):
    """Append ``df`` to ``folder`` as ``parts`` separate arrivals."""
    for i in range(parts):
        df.where(F.abs(F.xxhash64(*df.columns)) % parts == i).write.mode("append").parquet(folder)


def run_until_done(query):
    query.awaitTermination()
    assert query.exception() is None


def test_keys_seen_by_a_stream_are_kept_on_disk(spark, scratch):
    store = stream_ingest.STATE_STORE
    before = spark.conf.get(store, None)
    # A made-up entry.
    entry = (1, dt.datetime(2012, 5, 7), "05/06/2012", "1", "2", "1")
    land(spark.createDataFrame([entry], CRIME_ENTRIES), f"{scratch}/landing", 1)
    run_until_done(stream_ingest.insert_crimes_stream(
        parquet_stream(spark, f"{scratch}/landing", CRIME_ENTRIES), f"{scratch}/crime", f"{scratch}/results",
        f"{scratch}/quarantine", f"{scratch}/checkpoint", available_now=True))
    offsets = "".join(row.value for row in spark.read.text(f"{scratch}/checkpoint/offsets/0").collect())
    assert "RocksDBStateStoreProvider" in offsets
    assert spark.conf.get(store, None) == before


def test_replayed_batch_is_not_written_twice(spark, scratch):
    rows = crimes(spark)
    write_batch(rows, f"{scratch}/t", 7)
    write_batch(rows, f"{scratch}/t", 7)
    write_batch(rows.limit(1), f"{scratch}/t", 8)
    assert read_batches(spark, f"{scratch}/t").count() == rows.count() + 1


def test_live_counts_keep_late_rows(spark, scratch):
    rows = crimes(spark)
    landing = f"{scratch}/landing"
    land(rows, landing, 3)
    query = live.running_daily_counts_stream(parquet_stream(spark, landing, CRIME, 1), f"{scratch}/days",
                                             f"{scratch}/cp1", available_now=True)
    run_until_done(query)
    # A late row for an old day arrives after the restart.
    late = spark.createDataFrame([("01/15/2012", "QUEENS", 1, 2, 1, 1)], CRIME)
    late.write.mode("append").parquet(landing)
    query = live.running_daily_counts_stream(parquet_stream(spark, landing, CRIME, 1), f"{scratch}/days",
                                             f"{scratch}/cp1", available_now=True)
    run_until_done(query)
    assert bag(read_latest_batch(spark, f"{scratch}/days")) == bag(counts.crimes_per_day(rows.unionByName(late)))


def test_borough_totals_mark_the_top_borough(spark, scratch):
    rows = crimes(spark)
    landing = f"{scratch}/landing"
    land(rows, landing, 2)
    query = live.borough_totals_stream(parquet_stream(spark, landing, CRIME, 1), f"{scratch}/totals",
                                       f"{scratch}/cp", available_now=True)
    run_until_done(query)
    out = {r.borough: (r.n, r.is_top) for r in read_latest_batch(spark, f"{scratch}/totals").collect()}
    top = reports.top_borough(rows).first()
    assert out[top.borough] == (top.n, True)
    assert sum(1 for _, t in out.values() if t) == 1
    assert sum(n for n, _ in out.values()) == rows.count()


def test_raw_xml_files_stream_from_nested_folders(spark, scratch):
    import os

    from blotter.streaming.sinks import xml_file_stream

    body = ("﻿<?xml version=\"1.0\" encoding=\"UTF-8\"?>\r\n<resultats><date><jour>07</jour><mois>03</mois></date>"
            "<crime><borough>BRONX</borough><desc_crime>BURGLARY</desc_crime><desc_specificity>RESIDENCE"
            "</desc_specificity><jurisdiction>TRANSIT POLICE</jurisdiction></crime></resultats>\r\n")
    incoming = f"{scratch}/incoming"
    for sub in ("p000/00001", "p000/00002"):
        os.makedirs(f"{incoming}/{sub}")
        with open(f"{incoming}/{sub}/NYP_03_07_2012.xml", "w", encoding="utf-8") as f:
            f.write(body)
    query = stream_ingest.import_days_stream(
        xml_file_stream(spark, incoming, 1), descriptions(spark), jurisdictions(spark), f"{scratch}/crime",
        f"{scratch}/imported", f"{scratch}/quarantine", f"{scratch}/checkpoint", available_now=True)
    run_until_done(query)
    got = read_batches(spark, f"{scratch}/imported").collect()
    assert sorted(r.path.split("incoming/")[1] for r in got) == [
        "p000/00001/NYP_03_07_2012.xml", "p000/00002/NYP_03_07_2012.xml"]
    assert {(r.date, r.borough, r.crime_description_id, r.jurisdiction_id) for r in got} == {
        (dt.date(2012, 3, 7), "BRONX", 44, 2)}


def test_loads_of_streams_keep_the_rows_of_others(spark, scratch):
    rows = spark.createDataFrame([("01/02/2012", "BRONX", 1, 2, 3, 4)] * 5, CRIME)
    path = f"{scratch}/crime.parquet"
    append_crimes(rows, path)
    write_load(rows.limit(2), path, "imports", 0)
    write_load(rows.limit(1), path, "entries", 0)
    write_load(rows.limit(2), path, "imports", 0)
    append_crimes(rows.limit(1), path)
    assert read_table(spark, scratch, "crime").count() == 9
    assert read_table(spark, scratch, "crime").columns == CRIME.names
