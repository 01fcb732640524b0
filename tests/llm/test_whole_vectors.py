"""Exact search and vector codes against plain Python on invented vectors."""

import hashlib
import math

import numpy as np
import pytest

from blotter.llm import top_matches, vector_codes

NAN = float("nan")
# Rows that take no part, made up for the test.
UNUSABLE = [(900, None), (920, [None, 1.0]), (940, [NAN] * 6), (960, [float("inf")] * 6)]


def vectors(spark, rows):
    return spark.createDataFrame([(k, v, 7) for k, v in rows], "vec_id long, embedding array<double>, whole int")


def floors(vector, scale, length):
    return [math.floor(scale * x) for x in vector] + [0] * (length - len(vector))


@pytest.mark.parametrize("product", [top_matches.PRODUCT, (3, 7)])
def test_top_matches_equal_a_full_sort(spark, monkeypatch, product):
    monkeypatch.setattr(top_matches, "PRODUCT", product)
    monkeypatch.setattr(top_matches, "TILE", 9)
    monkeypatch.setattr(top_matches, "SHARD", 11)
    pick = np.random.default_rng(2)
    # Few different values, so that many scores are equal; one short vector and one of huge numbers.
    rows = [(k, v) for k, v in enumerate((pick.integers(-2, 3, (120, 6)) / 8).tolist())] + [(200, [0.5]), (201, [])]
    table = vectors(spark, rows + UNUSABLE)
    found = top_matches.top_matches(table.where("vec_id % 5 = 0"), table, k=4, scale=8).collect()
    whole = {k: floors(v, 8, 6) for k, v in rows}
    want = []
    for q in whole:
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), k) for k, v in whole.items() if k != q)
            want += [(q, rank, k, -score) for rank, (score, k) in enumerate(scores[:4], 1)]
    assert sorted(tuple(r) for r in found) == want


def test_top_matches_of_few_and_of_large_vectors(spark):
    rows = [(0, [3e8, -1.0]), (20, [1e300, 0.0]), (20, [1e300, 0.0]), (21, [2.0, 2.0])]
    found = top_matches.top_matches(vectors(spark, rows), vectors(spark, rows), k=20, scale=1).collect()
    most = math.isqrt((1 << 61) // 2)
    assert {(r.query_id, r.rank, r.vec_id): r.score for r in found} == {
        (0, 1, 20): 300_000_000 * most, (0, 2, 21): 599_999_998, (20, 1, 0): 300_000_000 * most,
        (20, 2, 21): 2 * most, (21, 1, 20): 2 * most, (21, 2, 0): 599_999_998}
    assert top_matches.top_matches(vectors(spark, []), vectors(spark, rows), 3, 1).count() == 0
    assert top_matches.top_matches(vectors(spark, rows), vectors(spark, []), 3, 1).count() == 0


def coded(rows, parts, entries, rounds, scale):
    """Codes, errors and codebooks by comparing every part with every entry."""
    length = -(-max(len(v) for _, v in rows) // parts) * parts
    width = length // parts
    cut = [[floors(v, scale, length)[p * width:(p + 1) * width] for p in range(parts)] for _, v in rows]
    first = sorted(range(len(rows)), key=lambda k: rows[k][0])[:entries]
    books = [[cut[k][p] for k in first] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), number) for number, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = [[] for _ in books[p]]
            for vector in cut:
                members[nearest(vector[p], books[p])[1]].append(vector[p])
            books[p] = [[sum(column) // len(group) for column in zip(*group)] if group else entry
                        for entry, group in zip(books[p], members)]
    found = [[nearest(vector[p], books[p]) for p in range(parts)] for vector in cut]
    return [("".join(f"{number:02x}" for _, number in row), sum(error for error, _ in row)) for row in found], books


@pytest.mark.parametrize("parts,entries", [(2, 16), (4, 5), (3, 64)])
def test_codes_equal_a_comparison_with_every_entry(spark, parts, entries):
    pick = np.random.default_rng(parts)
    rows = list(enumerate((pick.integers(-9, 10, (150, 8)) / 4).tolist())) + [(160, [1.0] * 3), (161, [])]
    table = vectors(spark, rows + UNUSABLE).repartition(5)
    found, books = vector_codes.compressed(table, parts, entries, 3, 4)
    codes, expected = coded(rows, parts, entries, 3, 4)
    assert books.tolist() == expected
    assert {r.vec_id: (r.code, r.error) for r in found.collect()} == dict(zip((k for k, _ in rows), codes))


def test_codes_of_a_folder(spark, scratch):
    pick = np.random.default_rng(8)
    rows = [(k, v, None if k % 3 == 0 else k % 3) for k, v in enumerate(pick.normal(size=(40, 16)).tolist())]
    spark.createDataFrame([*rows, (99, None, 1)], "vec_id long, embedding array<double>, label int").write.parquet(
        f"{scratch}/embeddings.parquet")
    codes, books = coded([row[:2] for row in rows], 8, 16, 6, 4096)
    text = ",".join(str(x) for part in books for entry in part for x in entry)
    found = {r.vec_id: r for r in vector_codes.embedding_codes(spark, scratch).collect()}
    assert len(found) == 40
    for (k, _, label), (code, error) in zip(rows, codes):
        total = sum(e for (_, e), row in zip(codes, rows) if row[2] == label)
        assert found[k][1:] == (code, error, total, hashlib.sha256(text.encode()).hexdigest())


def test_codes_of_an_empty_table(spark):
    found, books = vector_codes.compressed(vectors(spark, UNUSABLE))
    assert found.count() == 0 and books.size == 0
