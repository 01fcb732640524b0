"""Crime series against a search over all pairs, on made-up crimes."""

import datetime as dt
import random

import pyarrow as pa
import pytest

from blotter.functions.components import connected_components
from blotter.operators import series
from blotter.operators.series import crime_series
from blotter.schema import CRIME
from tests.fixtures import bag, descriptions

LABELS = [(1, "ROBBERY", "BANK"), (2, "ROBBERY", "STREET"), (9, "ROBBERY", "BANK")]


def series_of_pairs(rows, distance, days):
    """The series found by comparing every pair of crimes."""
    labels = {i: label for i, *label in LABELS}
    crimes = [(labels[i], dt.datetime.strptime(date.strip(), "%m/%d/%Y").date(), x, y)
              for date, _, x, y, i, _ in rows
              if i in labels and date != "unknown" and None not in (x, y) and (x, y) not in ((980061, 200006), (123, 456))]
    group = list(range(len(crimes)))

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for a, (label, day, x, y) in enumerate(crimes):
        for b, other in enumerate(crimes[:a]):
            if (other[0] == label and abs((other[1] - day).days) <= days
                    and (other[2] - x) ** 2 + (other[3] - y) ** 2 <= distance ** 2):
                group[root(a)] = root(b)
    found = {}
    for k, crime in enumerate(crimes):
        found.setdefault(root(k), []).append(crime)
    return sorted((*members[0][0], len(members), min(m[1] for m in members), max(m[1] for m in members),
                   min(m[2] for m in members), max(m[2] for m in members),
                   min(m[3] for m in members), max(m[3] for m in members))
                  for members in found.values() if len(members) > 1)


@pytest.mark.parametrize("distance, days", [(500, 7), (30, 0), (0, 3), (7, 1)])
def test_series_equal_a_search_over_all_pairs(spark, scratch, distance, days):
    rng = random.Random(distance + days)
    reach = max(distance, 1) * 12
    start = dt.date(1969, 11, 20)
    rows = [((start + dt.timedelta(rng.randrange(90))).strftime("%m/%d/%Y"), "BRONX", rng.randint(-reach, reach),
             rng.randint(-reach, reach) // 4, rng.choice([1, 2, 9]), 1) for _ in range(500)]
    rows += rows[:20] + [("unknown", None, 5, 5, 1, 1)] * 2 + [("01/05/1970", "BRONX", *at, 1, 1) for at in (
        (123, 456), (123, 456), (980061, 200006), (980061, 200006), (None, 5), (None, 5))]
    rows += [(" 1/5/1970", "BRONX", 10**9, 10**9, i, 1) for i in (1, 9, 77, -1)]
    found = crime_series(spark.createDataFrame(rows, CRIME), descriptions(spark, LABELS), f"{scratch}/work", distance, days)
    expected = series_of_pairs(rows, distance, days)
    assert len(expected) > 5
    assert bag(found) == expected


def test_a_long_chain_is_one_series_and_no_crimes_give_none(spark, scratch):
    chain = [("03/01/2012", "QUEENS", 500 * k, 0, 1, 1) for k in range(300)]
    found = crime_series(spark.createDataFrame(chain, CRIME), descriptions(spark, LABELS), f"{scratch}/chain")
    assert [(r.n_crimes, r.min_x, r.max_x) for r in found.collect()] == [(300, 0, 500 * 299)]
    assert crime_series(spark.createDataFrame([], CRIME), descriptions(spark, LABELS), f"{scratch}/none").isEmpty()


def test_components_take_loops_and_repeated_links(spark, scratch):
    links = spark.createDataFrame([(5, 5), (1, 2), (2, 1), (2, 3), (3, 4), (9, 8)], "a long, b long")
    assert bag(connected_components(links, f"{scratch}/components")) == [(2, 1), (3, 1), (4, 1), (9, 8)]


def test_crimes_packed_closely_need_few_links_between_tiles(spark, scratch):
    grid = [("03/01/2012", "QUEENS", 300 * x, 300 * y, 1, 1) for x in range(40) for y in range(40)]
    found = crime_series(spark.createDataFrame(grid, CRIME), descriptions(spark, LABELS), f"{scratch}/grid")
    assert [r.n_crimes for r in found.collect()] == [len(grid)]
    assert spark.read.parquet(f"{scratch}/grid/components/round-0").count() < len(grid) / 2


def test_tiles_are_cut_the_same_way_however_rows_arrive(monkeypatch):
    monkeypatch.setattr(series, "ROWS", 5)
    rows = pa.table({"kind": [1] * 4 + [2] * 16, "tile_x": [0] * 3 + [1] * 17})
    tables = list(series.whole_tiles(iter(rows.to_batches(max_chunksize=2)), ["kind", "tile_x"]))
    assert len(tables) > 1 and pa.concat_tables([t.drop_columns("tile") for t in tables]).equals(rows)
    ends = [t.slice(len(t) - 1).to_pylist()[0] for t in tables]
    starts = [t.slice(0, 1).to_pylist()[0] for t in tables]
    assert all((a["kind"], a["tile_x"]) != (b["kind"], b["tile_x"]) for a, b in zip(ends, starts[1:]))
