"""Spelling variants against comparing all pairs of words."""

import random
import re
from collections import Counter

import pytest

from npaflow.llm import spelling
from npaflow.llm.spelling import group_spellings

LETTERS = "abcdeÉéß"


def one_edit_away(word: str) -> set[str]:
    out = {word[:k] + word[k + 1 :] for k in range(len(word))}
    for c in LETTERS:
        out |= {word[:k] + c + word[k:] for k in range(len(word) + 1)} | {word[:k] + c + word[k + 1 :] for k in range(len(word))}
    return out - {word}


def expected(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w.translate(lower) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    n = {w: k for w, k in n.items() if len(w) >= 7 and k >= 2}
    rows, form = {}, {}
    for w in n:
        near = sorted((-n[x], x) for x in one_edit_away(w) if x in n)
        form[w] = near[0][1] if near and -near[0][0] >= 10 * n[w] else None
        rows[w] = (n[w], len(near))
    out = set()
    for w, (k, near) in rows.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, k, near, n.get(form[w])))
    return out


@pytest.mark.parametrize("part_words", [4096, 7])
def test_equals_comparing_all_words(spark, monkeypatch, part_words):
    # Cutting blocks into parts must not change anything.
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    rng = random.Random(3)
    words = ["".join(rng.choice(LETTERS) for _ in range(rng.randint(6, 10))) for _ in range(60)]
    words += [rng.choice(sorted(one_edit_away(w))) for w in words * 3]
    words += [rng.choice(sorted(one_edit_away(w))) for w in words]
    texts = [None, "", "short words only"]
    for w in words:
        texts += [f"{w}, {w}; " * rng.choice([1, 1, 2, 12, 150])] * 2
    texts.append("x" * 100_000 + " " + "abcdefg " * 3)
    got = group_spellings(spark.createDataFrame([(t, 1, "n") for t in texts], "text string, n int, word string"))
    rows = {tuple(r) for r in got.collect()}
    assert rows == expected(texts)
    assert any(r[1] and r[1] != r[2] for r in rows)  # some forms have forms themselves


def test_empty_table(spark):
    assert group_spellings(spark.createDataFrame([], "text string")).count() == 0
