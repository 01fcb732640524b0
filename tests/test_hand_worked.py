"""Reports over a small made-up record, with results worked out by hand.

It holds a missing and a misspelt borough, an unpadded and an impossible date,
repeated rows, ties, keys without a label and labels that two ids share.
"""

import datetime as dt

import pytest

from blotter.operators import counts, daily_stats, quality, reports
from tests.fixtures import bag, crimes, descriptions, jurisdictions

KINDS = [(1, "GRAND LARCENY", "OF AUTO"), (2, "GRAND LARCENY", "OF AUTO"), (3, "FRAUD", "CARD")]
AGENCIES = [(1, "CITY"), (2, "CITY"), (3, "PORT")]

# (copies, date text, borough, description id, jurisdiction id)
RECORD = [
    (2, "01/02/2012", "BRONX", 1, 1),
    (1, "1/2/2012", "BRONX", 2, 2),
    (1, "01/03/2012", None, 1, 1),
    (3, "01/03/2012", "queens ", 3, 3),
    (1, "02/01/2012", "BRONX", 3, 1),
    (1, "02/01/2012", "QUEENS", 3, 9),
    (1, "01/01/2013", "BRONX", -1, 1),
    (1, "02/30/2012", "BRONX", 1, 1),
]
JAN2, JAN3, FEB1, NEXT = dt.date(2012, 1, 2), dt.date(2012, 1, 3), dt.date(2012, 2, 1), dt.date(2013, 1, 1)

BY_CRIME = {
    counts.monthly_borough_counts: [
        (2012, 1, "BRONX", 3), (2012, 1, "queens ", 3), (2012, 1, None, 1), (2012, 2, "BRONX", 1), (2012, 2, "QUEENS", 1),
        (2013, 1, "BRONX", 1)],
    counts.crime_source_mix: [(2012, 1, "entry", 7), (2012, 2, "entry", 2), (2013, 1, "entry", 1)],
    # 2 January 2012 was a Monday.
    counts.weekday_counts: [(2012, 1, 3), (2012, 2, 4), (2012, 3, 2), (2013, 2, 1)],
    counts.canonical_borough_counts: [(2012, "BRONX", 4), (2012, "QUEENS", 4), (2012, None, 1), (2013, "BRONX", 1)],
    reports.top_borough_per_month: [(2012, 1, "BRONX", 3), (2012, 2, "BRONX", 1), (2013, 1, "BRONX", 1)],
    daily_stats.daily_stats_per_borough: [
        ("BRONX", 2, 4, 2, 1, 1, 2.0, 1.0), ("QUEENS", 1, 1, 1, 0, 0, 1.0, 0.0), ("queens ", 1, 3, 3, 0, 0, 3.0, 0.0)],
    daily_stats.monthly_daily_stats: [(1, 2, 7, 3.5, 0.5), (2, 1, 2, 2.0, 0.0)],
    daily_stats.busiest_day_per_month: [
        (2012, 1, JAN3, 4, JAN2, 3), (2012, 2, FEB1, 2, FEB1, 2), (2013, 1, NEXT, 1, NEXT, 1)],
    quality.crime_date_quality: [("02/30/2012", None, 1), ("1/2/2012", JAN2, 1)],
    quality.nonstandard_boroughs: [("queens ", "QUEENS", 3), (None, None, 1)],
    quality.repeated_crime_rows: [
        ("01/02/2012", "BRONX", 123, 456, 1, 1, 2), ("01/03/2012", "queens ", 123, 456, 3, 3, 3)],
}

BY_KIND = {
    counts.daily_counts_all_days: [
        (JAN2, "BRONX", "GRAND LARCENY", 3), (JAN3, "queens ", "FRAUD", 3), (JAN3, None, "GRAND LARCENY", 1),
        (FEB1, "BRONX", "FRAUD", 1), (FEB1, "QUEENS", "FRAUD", 1)],
    counts.category_counts_by_year: [(2012, "FRAUD", 5), (2012, "GRAND LARCENY", 4)],
    reports.monthly_recap_all_months: [
        (1, "BRONX", 1, "OF AUTO", 2), (1, "BRONX", 2, "OF AUTO", 1), (1, None, 1, "OF AUTO", 1)],
    reports.monthly_share_by_category: [
        ("fraud", 1, "queens ", 3, 100), ("fraud", 2, "BRONX", 1, 50), ("fraud", 2, "QUEENS", 1, 50),
        ("grand larceny", 1, "BRONX", 3, 75), ("grand larceny", 1, None, 1, 25)],
    reports.borough_category_share: [
        ("BRONX", "FRAUD", 1, 25), ("BRONX", "GRAND LARCENY", 3, 75), ("QUEENS", "FRAUD", 1, 100),
        ("queens ", "FRAUD", 3, 100), (None, "GRAND LARCENY", 1, 100)],
    quality.approx_top_crimes: [("FRAUD", "CARD", 5), ("GRAND LARCENY", "OF AUTO", 5)],
}


@pytest.mark.parametrize("report", BY_CRIME, ids=lambda report: report.__name__)
def test_reports_on_crimes(spark, report):
    assert bag(report(crimes(spark, RECORD))) == BY_CRIME[report]


@pytest.mark.parametrize("report", BY_KIND, ids=lambda report: report.__name__)
def test_reports_on_kinds_of_crime(spark, report):
    assert bag(report(crimes(spark, RECORD), descriptions(spark, KINDS))) == BY_KIND[report]


def test_reports_on_agencies_and_keys(spark):
    record, kinds, agencies = crimes(spark, RECORD), descriptions(spark, KINDS), jurisdictions(spark, AGENCIES)
    assert bag(counts.jurisdiction_counts(record, agencies)) == [
        (2012, 1, "CITY", 4), (2012, 2, "CITY", 1), (2012, 3, "PORT", 3), (2013, 1, "CITY", 1)]
    missing = quality.dangling_crime_keys(record, kinds, agencies).select("key_column", "key_value", "n_rows")
    assert bag(missing) == [("crime_description_id", -1, 1), ("jurisdiction_id", 9, 1)]
    shared = quality.duplicate_dimension_labels(kinds, agencies).drop("dimension", "ids")
    assert bag(shared) == [("CITY", None, 1), ("GRAND LARCENY", "OF AUTO", 1)]


def test_statistics_of_all_years_and_outliers(spark):
    record = crimes(spark, RECORD)
    assert bag(daily_stats.daily_stats(record, None)) == [(4, 10, 2, 1, 1, 2.5, pytest.approx(1.118034))]
    assert bag(daily_stats.outlier_days(record, z=1)) == [(JAN3, 4, pytest.approx(1.2247, abs=1e-4))]
