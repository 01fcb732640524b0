import datetime as dt

from blotter.operators import counts, daily_stats, reports
from fixtures import bag, crimes, descriptions, jurisdictions, rows_of

D = dt.date


def test_daily_report_lists_each_crime(spark):
    out = reports.daily_report(crimes(spark), descriptions(spark), jurisdictions(spark), D(2012, 1, 15))
    assert out.columns == ["borough", "description", "desc_specificity", "jurisdiction"]
    assert rows_of(out) == ([("BRONX", "GRAND LARCENY", "OF AUTO", "CITY POLICE")]
                            + [("BROOKLYN", "GRAND LARCENY", "FROM PERSON", "CITY POLICE")] * 3
                            + [("BROOKLYN", "ROBBERY", "FROM PERSON", "TRANSIT POLICE")] * 2)


def test_daily_report_drops_unknown_ids(spark):
    out = reports.daily_report(crimes(spark), descriptions(spark), jurisdictions(spark), D(2012, 2, 29))
    assert rows_of(out) == [("BROOKLYN", "BURGLARY", "RESIDENCE", "CITY POLICE")]


def test_daily_counts(spark):
    out = counts.daily_counts(crimes(spark), descriptions(spark), D(2012, 1, 15))
    assert bag(out) == [("BRONX", "GRAND LARCENY", 1), ("BROOKLYN", "GRAND LARCENY", 3),
                        ("BROOKLYN", "ROBBERY", 2)]


def test_monthly_recap_january(spark):
    out = reports.monthly_recap(crimes(spark), descriptions(spark), 1)
    assert rows_of(out) == [("BRONX", 2, "OF AUTO", 1), ("BROOKLYN", 1, "FROM PERSON", 3)]


def test_monthly_share(spark):
    out = reports.monthly_share(crimes(spark), descriptions(spark))
    assert bag(out) == [(1, "BRONX", 1, 25), (1, "BROOKLYN", 3, 75), (2, "BROOKLYN", 1, 100),
                        (11, "QUEENS", 2, 100)]


def test_monthly_share_compat(spark):
    out = reports.monthly_share_compat(crimes(spark))
    assert bag(out) == [(1, "BRONX", 1, 12), (1, "BROOKLYN", 5, 62), (1, "QUEENS", 2, 25),
                        (2, "BRONX", 1, 50), (2, "BROOKLYN", 1, 50), (11, "QUEENS", 2, 100)]


def test_share_of_29_in_100(spark):
    # Made-up month: 29 of 100 grand larcenies in one borough.
    rows = [(29, "03/01/2012", "BRONX", 1, 1), (71, "03/02/2012", "QUEENS", 1, 1)]
    share = dict((b, p) for _, b, _, p in rows_of(reports.monthly_share(crimes(spark, rows), descriptions(spark))))
    compat = dict((b, p) for _, b, _, p in rows_of(reports.monthly_share_compat(crimes(spark, rows))))
    assert share["BRONX"] == 29 and compat["BRONX"] == 28


def test_top_borough_and_ties(spark):
    assert rows_of(reports.top_borough(crimes(spark))) == [("BROOKLYN", 7)]
    tied = crimes(spark, [(2, "01/01/2012", "QUEENS", 1, 1), (2, "01/01/2012", "BRONX", 1, 1),
                          (5, "01/01/2012", None, 1, 1)])
    assert rows_of(reports.top_borough(tied)) == [("BRONX", 2)]


def test_top_crimes(spark):
    out = reports.top_crimes(crimes(spark), descriptions(spark))
    assert rows_of(out) == [("GRAND LARCENY", "FROM PERSON", 3), ("ROBBERY", "FROM PERSON", 2),
                            ("BURGLARY", "RESIDENCE", 1)]


def test_top_crimes_compat(spark):
    out = reports.top_crimes_compat(crimes(spark), descriptions(spark))
    assert rows_of(out) == [("GRAND LARCENY", "FROM PERSON", 5), ("GRAND LARCENY", "OF AUTO", 1),
                            ("BURGLARY", "RESIDENCE", 1)]


def test_top_crimes_with_fewer_than_k_groups(spark):
    few = crimes(spark, [(2, "01/01/2012", "QUEENS", 1, 1)])
    assert rows_of(reports.top_crimes(few, descriptions(spark))) == [("GRAND LARCENY", "FROM PERSON", 2)]


def test_top_crimes_per_borough_matches_top_crimes(spark):
    c, d = crimes(spark), descriptions(spark)
    per = [r[2:] for r in rows_of(reports.top_crimes_per_borough(c, d).orderBy("borough", "rank"))
           if r[0] == "BROOKLYN"]
    assert per == rows_of(reports.top_crimes(c, d))


def test_daily_extremes(spark):
    assert rows_of(daily_stats.daily_extremes(crimes(spark))) == [(D(2012, 1, 15), 6, D(2012, 11, 15), 2)]


def test_daily_extremes_ties_pick_earliest(spark):
    tied = crimes(spark, [(2, "03/02/2012", "QUEENS", 1, 1), (2, "03/01/2012", "QUEENS", 1, 1),
                          (1, "03/05/2012", "QUEENS", 1, 1), (1, "03/04/2012", "QUEENS", 1, 1)])
    assert rows_of(daily_stats.daily_extremes(tied)) == [(D(2012, 3, 1), 2, D(2012, 3, 4), 1)]


def test_daily_stats(spark):
    assert rows_of(daily_stats.daily_stats(crimes(spark))) == [(3, 11, 3, 3, 1, 3.666667, 1.699673)]


def test_empty_input_gives_no_rows(spark):
    empty = crimes(spark, [])
    d = descriptions(spark)
    assert daily_stats.daily_stats(empty).count() == 0
    assert daily_stats.daily_extremes(empty).count() == 0
    assert daily_stats.daily_count_percentiles(empty).count() == 0
    assert reports.top_borough(empty).count() == 0
    assert reports.top_crimes(empty, d).count() == 0
    assert reports.monthly_share(empty, d).count() == 0


def test_unreadable_dates_match_no_filter(spark):
    # Made-up date texts: padded, unpadded, spaced and unreadable.
    rows = [(1, "01/15/2012", "BRONX", 1, 1), (1, "1/15/2012", "BRONX", 1, 1), (1, " 01/15/2012 ", "BRONX", 1, 1),
            (1, "02/30/2012", "BRONX", 1, 1), (1, "2012-01-15", "BRONX", 1, 1), (1, "01/15/2O12", "BRONX", 1, 1)]
    assert rows_of(counts.crimes_per_day(crimes(spark, rows))) == [(D(2012, 1, 15), 3)]


def test_evolution_fills_missing_months(spark):
    out = rows_of(reports.monthly_evolution(crimes(spark), descriptions(spark)).where("borough = 'QUEENS'")
                  .orderBy("month"))
    assert len(out) == 12
    assert out[0] == (1, "QUEENS", 0, None, None)
    assert out[10] == (11, "QUEENS", 2, 0, 2)
    assert out[11] == (12, "QUEENS", 0, 2, -2)


def test_rollup_levels(spark):
    out = counts.crime_counts_rollup(crimes(spark), descriptions(spark))
    got = {r.level for r in out.collect()}
    assert got == {"year", "month", "borough", "description"}
    year_rows = {(r.year, r.n) for r in out.where("level = 'year'").collect()}
    # The row with description id -1 has no category and is not counted.
    assert year_rows == {(2012, 10), (2013, 1)}


def test_daily_counts_with_zeros_covers_the_year(spark):
    out = counts.daily_counts_with_zeros(crimes(spark))
    assert out.count() == 366
    assert out.agg({"n": "sum"}).first()[0] == 11
    assert counts.empty_days(crimes(spark)).count() == 363
