"""Fluency scores against counting in plain Python."""

import random
from collections import Counter
from math import log

import pytest

from npaflow.llm import fluency
from npaflow.llm.fluency import BACKOFF, score_fluency


def by_counting(texts):
    words = [(t or "").lower().split() for t in texts]
    pairs = [Counter(zip([None, *w], w)) for w in words]
    every, single = sum(pairs, Counter()), Counter(x for w in words for x in w)
    total, single[None] = sum(single.values()), len(texts)
    scores = []
    for w, own in zip(words, pairs):
        others = {p: every[p] - own[p] for p in own}
        sums = sum(n * (log(others[p] / single[p[0]]) if others[p] else log(BACKOFF * single[p[1]] / total)) for p, n in own.items())
        scores.append(sums / len(w) if w else None)
    return scores


def test_equals_counting(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(5000)]
    # Word ranks follow a steep law, so that both very frequent and single words occur.
    texts = [" ".join(words[min(4999, int(rng.paretovariate(0.4)))] for _ in range(rng.randrange(200))) for _ in range(150)]
    texts += [None, "", "W1 w1", "only", texts[0], "x " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    found = {r.doc_id: r for r in score_fluency(docs).collect()}
    for i, expected in enumerate(by_counting(texts)):
        assert found[i].n_words == len((texts[i] or "").split())
        assert found[i].log_score == (None if expected is None else pytest.approx(expected, abs=1e-4))


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id bigint, text string")
    found = score_fluency(docs).collect()
    assert sorted((r.doc_id or 0, r.n_words) for r in found) == [(0, 1), (1, 2), (1, 2)]
    assert score_fluency(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [0, 40])
def test_rare_words_keep_their_own_counts(spark, monkeypatch, size):
    monkeypatch.setattr(fluency, "VOCABULARY", size)
    monkeypatch.setattr(fluency, "WORDS_PER_PART", 1000)
    rng = random.Random(4)
    texts = [" ".join(f"w{int(rng.paretovariate(0.5)) % 3000}" for _ in range(rng.randrange(80))) for _ in range(120)]
    texts += ["rare pair", "a rare pair", "rare pair rare pair", "never seen strings", "W1", texts[0], "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    found = {r.doc_id: r.log_score for r in score_fluency(docs).collect()}
    assert found == {i: None if x is None else pytest.approx(x, abs=1e-4) for i, x in enumerate(by_counting(texts))}
