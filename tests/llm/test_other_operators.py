"""URL filter and embedding groups on invented rows."""

import datetime as dt

import numpy as np

from blotter.llm import embedding_dedup, url_filter


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    day = dt.date
    entries = spark.createDataFrame(
        [("ads", "Bad.example", True, day(2024, 1, 10)), ("ads", "bad.example", False, day(2024, 2, 1)),
         ("ads", "bad.example", True, day(2024, 1, 12)), ("spam", "sub.bad.example", True, day(2024, 1, 20)),
         ("spam", None, True, day(2024, 1, 1))], "list string, domain string, listed boolean, since date")
    cases = [("http://bad.example/x", 9, []), ("http://bad.example/x", 10, ["ads"]),
             ("https://u@sub.BAD.example:80/", 20, ["ads", "spam"]), ("http://notbad.example/", 20, []),
             ("no url", 20, []), (None, 20, []), ("http://sub.bad.example", 32, ["spam"])]
    captures = spark.createDataFrame(
        [(k, url, dt.datetime(2024, 1, 1) + dt.timedelta(days=d - 1, hours=5)) for k, (url, d, _) in enumerate(cases)],
        "page_id long, url string, fetched_at timestamp")
    found = {r.page_id: r for r in url_filter.filter_captures(captures, entries).collect()}
    assert [found[k].lists for k in range(len(cases))] == [lists for _, _, lists in cases]
    assert all(r.blocked == bool(r.lists) for r in found.values())


def test_embedding_groups_equal_all_pairs(spark):
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(40, 32))
    vectors = np.repeat(centres, 8, axis=0) + pick.normal(size=(320, 32)) * 0.15
    vectors[7] = vectors[3]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 32), (1002, [None] * 32), (1003, [float("nan")] * 32), (1004, [1.0]),
           (1005, rows[0][1] + [0.0])]
    short = [(1010, [1.0, 2.0]), (1011, [1.0, 2.1]), (1012, [1.0, 2.0]), (1013, [-1.0, 2.0])]
    table = spark.createDataFrame(rows + odd + short, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(table, cell_vectors=60).collect()}
    links = np.array([found[k].n_links for k in range(320)])
    assert (links == near.sum(1) - 1).all()
    assert all(found[k].n_links == 0 and found[k].component_id == k and found[k].kept for k, _ in odd)
    assert [(found[k].n_links, found[k].component_id) for k, _ in short] == [(2, 1010)] * 3 + [(0, 1013)]


def test_no_link_between_cells_is_lost(spark):
    pick = np.random.default_rng(6)
    units = pick.normal(size=(300, 32))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    aside = pick.normal(size=(300, 32))
    aside -= (aside * units).sum(1, keepdims=True) * units
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    pairs = np.concatenate([units, 0.91 * units + np.sqrt(1 - 0.91 ** 2) * aside])
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(pairs)], "vec_id long, embedding array<double>")
    found = embedding_dedup.near_duplicates(table, cell_vectors=60).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in found} == {(k, 1, k % 300) for k in range(600)}


def test_centres_are_fitted_on_a_bounded_sample(spark):
    table = spark.range(5000).selectExpr("id", "array(id + 1D, 1D) AS embedding")
    assert embedding_dedup.fitting_sample(table, 5000, 80).count() == 80
    assert embedding_dedup.fitting_sample(table, 5000, 6000).count() == 5000
