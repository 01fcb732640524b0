"""Small invented tables for golden tests (all rows are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.schema import CRIME, CRIME_DESCRIPTION, JURISDICTION

DESCRIPTIONS = [
    (1, "GRAND LARCENY", "FROM PERSON"),
    (2, "GRAND LARCENY", "OF AUTO"),
    (3, "ROBBERY", "FROM PERSON"),
    (44, "BURGLARY", "RESIDENCE"),
]
JURISDICTIONS = [(1, "CITY POLICE"), (2, "TRANSIT POLICE")]

# (copies, date text, borough, description id, jurisdiction id)
GOLDEN_ROWS = [
    (3, "01/15/2012", "BROOKLYN", 1, 1),
    (2, "01/15/2012", "BROOKLYN", 3, 2),
    (1, "01/15/2012", "BRONX", 2, 1),
    (1, "02/29/2012", "BROOKLYN", 44, 1),
    (1, "02/29/2012", "BROOKLYN", 2, -1),
    (1, "02/29/2012", "BRONX", -1, 1),
    (2, "11/15/2012", "QUEENS", 1, 1),
    (1, "01/15/2013", "MANHATTAN", 1, 1),
]


def crimes(spark: SparkSession, rows=GOLDEN_ROWS, coords=(123, 456)) -> DataFrame:
    data = [(d, b, coords[0], coords[1], i, j) for n, d, b, i, j in rows for _ in range(n)]
    return spark.createDataFrame(data, CRIME)


def descriptions(spark: SparkSession, rows=DESCRIPTIONS) -> DataFrame:
    return spark.createDataFrame(rows, CRIME_DESCRIPTION)


def jurisdictions(spark: SparkSession, rows=JURISDICTIONS) -> DataFrame:
    return spark.createDataFrame(rows, JURISDICTION)


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def bag(df: DataFrame) -> list[tuple]:
    return sorted(rows_of(df), key=lambda r: tuple((v is None, v if v is not None else 0) for v in r))
