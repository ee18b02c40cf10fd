"""Sampled segmentations: lossless, reproducible, and as frequent as their probabilities."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from npaflow.llm.pieces import PieceVocabulary, decode, encode, encode_documents, read_model


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary(read_model())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(max_size=90), min_size=1, max_size=6))
def test_decoding_gives_back_any_text(vocabulary, texts):
    ids, counts = encode(texts, np.arange(len(texts)), vocabulary)
    assert decode(ids, counts, vocabulary) == texts


def test_spaces_the_space_sign_and_unknown_characters_survive(vocabulary):
    texts = ["", " ", "  a  ", "▁", " ▁▁ x", "\U0001f9ff\U00013000", "\r\n\t", "<0x41></s>", "x" * 5000]
    ids, counts = encode(texts, np.arange(len(texts)), vocabulary)
    assert decode(ids, counts, vocabulary) == texts and counts[0] == 0


def test_segmentations_come_as_often_as_their_probability(vocabulary):
    n, word = 40_000, "the"
    ids, counts = encode([word] * n, np.arange(n) * 7919, vocabulary)
    drawn = Counter(tuple(x.tolist()) for x in np.split(ids, np.cumsum(counts)[:-1]))
    weight = {int(i): w / 10.0 ** len(vocabulary.bytes_of[i]) for i, w in zip(vocabulary.ids, vocabulary.weights)}
    chance = {cut: np.prod([weight[i] for i in cut]) for cut in drawn}
    total = sum(chance.values())
    for cut, p in chance.items():
        assert drawn[cut] / n == pytest.approx(p / total, abs=0.012)


def test_long_words_have_no_forced_cuts(vocabulary):
    # Far from its ends, a word of equal syllables is cut alike everywhere.
    n, length = 3000, 450
    ids, counts = encode(["the" * (length // 3)] * n, np.arange(n) * 7919, vocabulary)
    ends = np.cumsum([len(vocabulary.bytes_of[i]) for i in ids]) % (length + 1)  # a space stands before each text
    share = np.bincount(ends, minlength=length + 1) / n
    inner = share[31:-30].reshape(-1, 3)
    assert inner.max() < 0.97 and np.ptp(inner, axis=0).max() < 0.09
    texts = ["的" * 10_000 + "x" * 100_000, "ab1" * 30_000]
    ids, counts = encode(texts, np.arange(2), vocabulary)
    assert decode(ids, counts, vocabulary) == texts


def test_documents_are_cut_alike_in_every_run(spark):
    rows = [(1, "Some words here"), (2, "Some words here"), (2, "Some words here"), (3, None), (4, ""), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    first, again = (sorted(map(tuple, encode_documents(d, read_model()).collect()), key=str) for d in (docs, docs.repartition(4)))
    assert first == again and all(r[3] for r in first)
    found = {r[0]: r[1] for r in first}
    assert found[3] is None and found[4] == []
    assert encode_documents(docs.limit(0), read_model()).count() == 0
