"""Mixing sources: targets by hand, yields near them, documents repeated as the mix says."""

import random
from collections import defaultdict

import pytest

from npaflow.llm.mixing import mix_sources, repeat_to_mix, source_targets

SCHEMA = "doc_id bigint, text string, source string"


def test_targets_go_by_weight_and_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 600), ("b", 300), ("B", 60), (None, 40)], "source string, source_size long")
    # Weights: B 1, a 2, b 3, null 1. Null stops at 120; then 880 go to B, a and b by 1, 2, 3.
    found = {r.source: r.target for r in source_targets(sizes).collect()}
    assert found == pytest.approx({"B": 880 / 6, "a": 880 / 3, "b": 440.0, None: 120.0})


def test_each_source_yields_its_target(spark):
    rng = random.Random(2)
    rows = [(i, "w " * min(3000, int(rng.paretovariate(1.1) * 20)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(1500)]
    found = [r.asDict() for r in mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(r["doc_id"] for r in found) == list(range(1500))
    source, taken, target = {i: s for i, _, s in rows}, defaultdict(int), {}
    for r in found:
        assert r["size"] == len(rows[r["doc_id"]][1].split()) and 0 <= r["taken"] <= 3 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert dict(taken) == pytest.approx(target, rel=0.05)
    again = [r.asDict() for r in mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()]
    assert sorted(again, key=str) == sorted(found, key=str)


def test_texts_without_words_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, "x", None), (None, "y", "b"), (3, "x", None)], SCHEMA)
    found = mix_sources(docs).collect()
    assert len(found) == 5 and all(r.taken == 0 for r in found if r.doc_id in (1, 2))
    assert mix_sources(docs.limit(0)).count() == 0


def test_documents_are_repeated_and_keep_their_columns(spark):
    docs = spark.createDataFrame([(i, "w " * 50, "ab"[i % 10 == 0], "x", i) for i in range(100)], f"{SCHEMA}, copies string, mixed_id int")
    mixed = repeat_to_mix(docs)
    assert mixed.schema == docs.schema
    times = {r.doc_id: r.copies for r in mix_sources(docs).collect()}
    counted = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counted == {i: n for i, n in times.items() if n}
