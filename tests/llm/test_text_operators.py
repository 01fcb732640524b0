"""Corpus operators against brute force, round trips and held-out labels on invented rows."""

import collections
import hashlib
import math
import os
import random
import zlib

import pytest

from blotter.llm import (decontamination, language_id, mixing, simhash, suffix_dedup, token_counts, token_files,
                         toxicity)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string"


def words(seed, n, stems="ka lo mi ru te sa no vi"):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(stems.split(), k=pick.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented documents with copies, a near copy, odd texts, nulls and a repeated row."""
    base = words(1, 120)
    near = base.replace(base.split()[60], "other", 1)
    texts = [base, base, near, words(2, 40), words(3, 3000), "", None, "one", "1 2 3 !", "A.b, c\x0b<|endoftext|> É́"]
    texts += [words(k, 30) for k in range(10, 40)] + ["ab" * 300]
    rows = [(k, text, "xx", None if k == 3 else f"s{k % 3}", 0, "extra") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3], (None, words(5, 50), None, "s1", None, None)], DOCS)


def local(docs):
    return [(row.doc_id, row.text or "") for row in docs.collect()]


def test_removed_bytes_equal_brute_force(docs):
    texts = [(name, text.encode()) for name, text in local(docs)]
    length, expected = 40, collections.Counter()
    seen = collections.Counter(b[k:k + length] for _, b in texts for k in range(len(b) - length + 1))
    for name, b in texts:
        gone = [False] * len(b)
        for k in range(len(b) - length + 1):
            if seen[b[k:k + length]] > 1:
                gone[k:k + length] = [True] * length
        kept = bytes(x for x, y in zip(b, gone) if not y)
        spans = sum(y and not (k and gone[k - 1]) for k, y in enumerate(gone))
        expected[name, len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept] += 1
    found = suffix_dedup.remove_repeats(docs, length).collect()
    assert collections.Counter((*row[:5], bytes(row.kept)) for row in found) == expected


def test_simhash_groups_equal_all_pairs(docs, spark):
    def fingerprint(text):
        hashes = simhash.shingle_hashes(text, 3)
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [(name, fingerprint(text)) for name, text in local(docs)]
    group = {value: value for _, value in prints}
    for _ in group:
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    first = {g: min((n for n, p in prints if group[p] == g and n is not None), default=None) for g in group.values()}
    expected = collections.Counter((name, f"{value:016x}", first[group[value]]) for name, value in prints)
    assert collections.Counter(map(tuple, simhash.near_duplicates(docs).collect())) == expected


def test_large_buckets_link_like_small_ones(spark, monkeypatch):
    pick = random.Random(4)
    values = {pick.getrandbits(20) << 30 ^ (1 << pick.randrange(64)) * pick.randint(0, 1) for _ in range(60)}
    values |= {v ^ 1 << pick.randrange(63) for v in list(values)[:40]}
    prints = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint long")
    from blotter.llm.components import connected_components

    small = {tuple(r) for r in connected_components(simhash.links(prints)).collect()}
    monkeypatch.setattr(simhash, "PAIRED_BUCKET", 1)
    assert {tuple(r) for r in connected_components(simhash.links(prints)).collect()} == small


def test_token_files_round_trip(docs, spark, tmp_path):
    path = token_files.default_tokenizer()
    plain = token_files.Tokenizer.from_file(path)
    # Made-up words whose capital letters have no composed form with their mark.
    marked = ["H\u0331a", "T\u0308a", "W\u030aa", "Y\u030aa", "J\u030ca", "T\u0344a"]
    docs = docs.unionByName(spark.createDataFrame(
        [(100 + k, text, None, None, None, None) for k, text in enumerate(marked)], DOCS))
    expected = collections.Counter()
    for name, text in local(docs):
        ids = plain.encode(text, add_special_tokens=False).ids + [1]
        expected[name, len(ids), zlib.crc32(b"".join(k.to_bytes(4, "little") for k in ids))] += 1
    token_files.write_token_files(docs, path, str(tmp_path / "files"))
    found = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    assert collections.Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in found) == expected
    assert [row.start for row in found] == [sum(r.n_tokens for r in found[:k]) for k in range(len(found))]
    names = [-1 if row.doc_id is None else row.doc_id for row in found]
    assert names == sorted(names)


def test_mix_meets_targets(docs):
    rows = mixing.mix(docs, max_epochs=3).collect()
    assert len(rows) == docs.count() and all(row.taken <= 3 * row.size for row in rows)
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(sum(row.size for row in rows))
    for source in {row.source for row in rows}:
        own = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in own) - own[0].target) <= max(row.size for row in own)
    copies = mixing.mixed_documents(docs)
    assert copies.columns == docs.columns and copies.count() == sum(row.copies for row in rows)


def test_leaks_survive_replaced_words(spark):
    item = words(7, 30)
    swapped = item.split()
    swapped[5] = swapped[16] = swapped[27] = "zzz"
    texts = [words(8, 50) + " " + item.upper(), words(9, 20) + " " + " ".join(swapped), words(10, 200), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(3, item), (2, item), (4, None), (5, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.leaks(docs, benchmark).collect()} == {(0, 2), (1, 2)}
    assert {r.doc_id for r in decontamination.decontaminated(docs, benchmark).collect()} == {2, 3, 4}


def test_short_items_must_occur_whole(spark):
    texts = ["so it is Too, short!", "too long", "short too", "a b c d e f g", "b c d e f g h"]
    # Extra columns, named like those that the operator makes.
    docs = spark.createDataFrame([(k, text, 1, 2) for k, text in enumerate(texts)],
                                 "doc_id long, text string, text_hash int, item_id int")
    benchmark = spark.createDataFrame([(5, "too short"), (6, "."), (7, "a b c d e f g"), (8, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.leaks(docs, benchmark).collect()} == {(0, 5), (3, 7)}
    assert {r.doc_id for r in decontamination.decontaminated(docs, benchmark).collect()} == {1, 2, 4}


def test_one_document_of_each_group_stays(docs, spark):
    other = [(None, words(60, 50), None, None, None, None), (30, words(61, 50), None, None, None, None)]
    table = docs.unionByName(spark.createDataFrame(other, DOCS))
    kept = simhash.deduplicated(table)
    groups = {row.fingerprint: row.component_id for row in simhash.near_duplicates(table).collect()}
    # Rows without an id and different texts under one id stay, as nothing is like them.
    assert sum(row.doc_id is None for row in kept.collect()) == 2
    assert sum(row.doc_id == 30 for row in kept.collect()) == 2
    named = {row.doc_id for row in kept.collect()} - {None}
    assert named == set(groups.values()) - {None} | {30} and kept.columns == docs.columns


def test_pipeline_keeps_odd_rows(docs, spark, scratch):
    import corpus_pipeline

    # Invented languages, as in the test of languages; one document has no id and two share one.
    rows = [(k, words(k, 40, "ka lo mi ru" if k % 2 else "the sch ung per"), "aa" if k % 2 else "bb", "s", 0, "")
            for k in range(200)]
    rows += [(None, words(300, 40, "ka lo mi ru"), None, "s", None, None), (7, words(301, 40, "ka lo mi ru"), "aa", "s", 0, ""),
             (500, rows[0][1], "bb", "s", 0, ""), (501, rows[9][1] + " " + words(302, 14), "aa", "s", 0, "")]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, words(302, 14))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = collections.Counter(row.doc_id for row in corpus_pipeline.run(spark, scratch).collect())
    assert found[None] and found[7] >= 2 and not found[500] and not found[501]
    assert set(range(200)) <= set(found)


def test_token_counts_equal_best_split(docs):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    scores = token_counts.ranked_vocabulary(vocabulary)

    def pieces(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            options = [(best[k][0] + scores[word[k:end]], best[k][1] + 1) for k in range(end) if word[k:end] in scores]
            options.append((best[-1][0] - 100.0, best[-1][1] + len(word[end - 1].encode())))
            best.append(max(options, key=lambda option: option[0]))
        return best[-1][1]

    expected = collections.Counter(
        (name, len(text.split()), sum(pieces(token_counts.WORD_START + w) for w in text.split()))
        for name, text in local(docs) if len(text) < 5000)
    found = token_counts.count_tokens(docs.where("text IS NULL OR length(text) < 5000"), vocabulary).collect()
    assert collections.Counter(map(tuple, found)) == expected


def test_languages_and_toxicity_of_held_out_rows(spark):
    # Invented languages and an invented insult.
    rows = [(k, words(k, 40, "ka lo mi ru" if k % 2 else "the sch ung per") + (" grobzak" * 3 if k % 5 == 0 else ""),
             "aa" if k % 2 else "bb") for k in range(300)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 !", None), (902, "", "bb")],
                                 "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify(docs).collect()}
    held = [k for k, _, _ in rows if found[k].held_out]
    assert held == [k for k in range(300) if zlib.crc32(str(k).encode()) % 5 == 0]
    assert sum(found[k].lang_pred == rows[k][2] for k in held) >= 0.95 * len(held)
    assert {found[k].lang_pred for k in (900, 901, 902)} == {"und"}
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(300)] + [(1, None)], "doc_id long, toxic int")
    toxic = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert len(toxic) == 303 and sum(toxic[k].predicted == int(k % 5 == 0) for k in held) >= 0.9 * len(held)


def test_toxic_words_of_any_script_are_told_apart(spark, monkeypatch):
    # Invented sentences; the insult of each script is invented too.
    pick = random.Random(3)
    scripts = [("абвгдежзик", 5, " ", "зверогад"), ("天地人山水火木金土日月年上下左右大小中心", 1, "", "犬蛇")]
    rows = []
    for k in range(600):
        letters, size, gap, insult = scripts[k % 2]
        text = ["".join(pick.choices(letters, k=size)) for _ in range(40)]
        rows.append((k, gap.join(text[:20] + [insult] * (k % 3 == 0) + text[20:]), int(k % 3 == 0)))
    table = spark.createDataFrame(rows + [(k + 600, *row[1:]) for k, row in enumerate(rows[:5])],
                                  "doc_id long, text string, toxic int")
    scores = {r.doc_id: r for r in toxicity.score_toxicity(table, table).collect()}
    held = [k for k in range(600) if scores[k].held_out]
    assert sum(scores[k].predicted == rows[k][2] for k in held) >= 0.95 * len(held)
    monkeypatch.setattr(toxicity, "FREQUENT_WORDS", 1)
    joined = {r.doc_id: r.score for r in toxicity.score_toxicity(table, table).collect()}
    assert joined == pytest.approx({k: r.score for k, r in scores.items()}, abs=1e-6)


def test_toxic_evidence_equals_plain_counting(spark):
    # Invented words; those of toxic texts start with x.
    pick = random.Random(5)
    rows = [(k, " ".join(pick.choice("x" if k % 3 == 0 and pick.random() < .5 else "abc") + str(pick.randrange(9))
                         for _ in range(pick.randrange(12))), int(k % 3 == 0)) for k in range(200)]
    rows += [(200 + k, rows[0][1], 0) for k in range(50)] + [(300, None, 1)]
    labels = {}
    for _, text, toxic in rows:
        labels[text] = max(toxic, labels.get(text, 0))
    seen = [collections.Counter(word for text, toxic in labels.items() if text and toxic == c for word in set(text.split()))
            for c in (0, 1)]

    def discount(n):
        return min(n, toxicity.DISCOUNT * n ** 0.5)

    freed = [sum(map(discount, counts.values())) for counts in seen]
    total = sum(map(sum, (counts.values() for counts in seen)))

    def ratio(word):
        shared = (seen[0][word] + seen[1][word]) / total
        chance = [(seen[c][word] - discount(seen[c][word])) / freed[c] + shared for c in (0, 1)]
        return max(0, math.log(chance[1] / chance[0]) - toxicity.MARGIN)

    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    counts = toxicity.count_words(toxicity.different_texts(table.drop("toxic"), table.select("doc_id", "toxic")))
    found = toxicity.with_evidence(table.select("doc_id", "text"), toxicity.telling_words(counts)).collect()
    texts = {k: set((text or "").split()) for k, text, _ in rows}
    assert len(found) == len(rows) and sum(r.evidence > 0 for r in found) > 20
    assert {r.doc_id: r.evidence for r in found} == pytest.approx(
        {k: sum(map(ratio, found_words)) / max(len(found_words), 1) ** 0.5 for k, found_words in texts.items()})


def test_toxicity_without_documents_or_labels(spark):
    table = spark.createDataFrame([(k, f"la ka {k}", None) for k in range(20)], "doc_id long, text string, toxic int")
    assert toxicity.score_toxicity(table.limit(0), table).count() == 0
    assert {r.score for r in toxicity.score_toxicity(table, table).collect()} == {0.5}


def test_copies_do_not_crowd_out_other_texts(spark):
    copied = spark.range(20000).selectExpr("'la la' AS text", "'aa' AS lang")
    others = spark.range(1000).selectExpr("concat('ka ', id) AS text", "'aa' AS lang")
    sample = [row.text for row in language_id.fitting_sample(copied.unionByName(others)).collect()]
    assert 500 <= len(sample) <= 700 and len(set(sample)) == len(sample)


@pytest.mark.parametrize("operator", [mixing.mix, simhash.near_duplicates, suffix_dedup.remove_repeats,
                                      language_id.identify, simhash.deduplicated, mixing.mixed_documents])
def test_empty_tables_give_empty_results(docs, operator):
    assert operator(docs.limit(0)).count() == 0
