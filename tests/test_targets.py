"""JDBC copy and normalised table."""

import collections
import uuid

from blotter.plans import normalize
from fixtures import crimes

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_typed_table_and_quarantine(spark, scratch):
    rows = crimes(spark, [(2, "01/15/2012", "BRONX", 1, 1), (1, "02/30/2012", "BRONX", 1, 1)])
    normalize.write_typed_crimes(rows, f"{scratch}/typed", f"{scratch}/quarantine", partitions=2)
    typed = spark.read.parquet(f"{scratch}/typed")
    assert typed.count() == 2 and {r.year for r in typed.collect()} == {2012}
    assert [r.date for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == ["02/30/2012"]
