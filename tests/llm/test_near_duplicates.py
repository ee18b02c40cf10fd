"""Near-duplicate groups against comparing all pairs."""

import random

import numpy as np

from npaflow.llm.near_duplicates import WORDS, _maybe_similar, _similar_by_hashes, drop_near_duplicates, group_near_duplicates, short_hashes, sketch

SCHEMA = "doc_id bigint, text string"


def shingles(text):
    words = (text or "").encode().lower().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


def by_all_pairs(texts):
    """Smallest id reachable over links, by comparing every pair."""
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), g, g == i) for i, g in group.items()}


def grouped(spark, rows):
    found = group_near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3))
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()}


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    texts = {}
    for _ in range(30):
        own = rng.choices(words, k=rng.choice([6, 30, 120, 400]))
        # Each version changes its predecessor, so that some groups hang together by chains only.
        for _ in range(rng.choice([1, 2, 20])):
            texts[len(texts) * 7 % 1009] = " ".join(own)
            own = [rng.choice(words) if rng.random() < 0.02 else w for w in own]
    texts |= {2000: None, 2001: "", 2002: " \n ", 2003: "a b", 2004: "A\tB", 2005: "a b c", 2006: "Ä b", 2007: "ä b"}
    expected = by_all_pairs(texts)
    assert len({g for _, g, _ in expected.values()}) < len(texts) - 10
    assert grouped(spark, list(texts.items())) == expected


def test_similarity_of_exactly_three_quarters_is_a_link(spark):
    # 7 shingles against 7 with 6 in common: 6 of 8; and 5 in common: 5 of 9.
    base = [f"x{k}" for k in range(11)]
    rows = [(1, " ".join(base)), (2, " ".join([*base[:10], "other"])), (3, " ".join([*base[:9], "third", "fourth"]))]
    assert grouped(spark, rows) == by_all_pairs(dict(rows))
    assert grouped(spark, rows)[2] == (7, 1, False)


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (None, None)], SCHEMA)
    found = sorted(map(tuple, group_near_duplicates(docs).collect()), key=str)
    assert found == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (None, 0, None, True)]
    assert group_near_duplicates(docs.limit(0)).count() == 0


def test_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "x", 1), (2, "a b c d e  f", None, None)], f"{SCHEMA}, component string, dropped_id int")
    left = drop_near_duplicates(docs)
    assert left.schema == docs.schema
    assert [r.doc_id for r in left.collect()] == [1]


def test_sketches_never_rule_out_similar_small_texts(spark):
    rng = np.random.default_rng(6)
    rows = []
    for k in range(6000):
        # 6 of 8, 9 of 12 or 60 of 80 shingles in common: a similarity of exactly 0.75.
        n = (1, 1.5, 10)[k % 3]
        shingles = rng.integers(0, 1 << 64, int(8 * n), np.uint64)
        own = int(n)
        for part in (shingles[own:], np.delete(shingles, slice(own, int(2 * n)))):
            bits = sketch(np.sort(part))
            rows.append((k, len(part), bits.tolist(), int(np.bitwise_count(bits[:WORDS].view(np.uint64)).sum())))
    schema = "pair int, size long, sketch array<long>, filled long"
    x, y = (spark.createDataFrame(rows[i::2], schema).alias(name) for i, name in enumerate("xy"))
    assert x.join(y, "pair").selectExpr(f"{_maybe_similar('x', 'y')} AS kept").where("NOT kept").count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    base = "a b c d e f g h i j k l m n o p"
    rows = [(2, base), (2, f"{base} q"), (None, base), (None, "z y x w v u"), (None, "z y x w v u"), (2, "other words that stand alone here"), (None, ""), (None, None)]
    left = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    found = sorted(((r.doc_id, (r.text or "")[:3]) for r in left), key=str)
    assert found == sorted([(2, "a b"), (2, "oth"), (None, "z y"), (None, ""), (None, "")], key=str)


def test_short_hashes_tell_texts_on_either_side_of_the_limit_apart(spark):
    rng = np.random.default_rng(7)
    rows = []
    for k in range(400):
        # 120 of 160 shingles in common, or 119 of 161.
        own = 20 + k % 2
        shingles = rng.integers(0, 1 << 64, 160 + k % 2, np.uint64)
        for part in (shingles[own:], np.delete(shingles, slice(own, 2 * own))):
            rows.append((k, len(part), short_hashes(part).tolist()))
    x, y = (spark.createDataFrame(rows[i::2], "pair int, size long, hashes array<int>").alias(name) for i, name in enumerate("xy"))
    found = x.join(y, "pair").selectExpr("pair % 2 AS below", f"{_similar_by_hashes('x', 'y')} AS kept").distinct().collect()
    assert {(r.below, r.kept) for r in found} == {(0, True), (1, False)}
