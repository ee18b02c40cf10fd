"""Licenses in texts: settled phrases against a plain search, rules by examples."""

import random
import re
from dataclasses import replace

import pytest

from npaflow.llm.license_rules import license_rules
from npaflow.llm.licenses import PHRASES, LicenseFinder, document_licenses, scan_licenses, word_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(1)
    parts = ["under the MIT License", "Apache License, Version 2.0", "CC-BY-NC", "cc by", "nc", "ünder", "the", "2", "\n", "--", "É", "\x00", "mit"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "", ".", "  "]) for _ in range(rng.randint(0, 30))) for _ in range(300)]
    texts += [None, "", "...", "cc by nc " * 20_000]
    docs = spark.createDataFrame([(k, t, "x", 0) for k, t in enumerate(texts)], "doc_id long, text string, phrases string, first int")
    for r in scan_licenses(docs).collect():
        words = words_of(texts[r["doc_id"]])
        want = [
            (label, k, k + n - 1, 1.0)
            for k in range(len(words))
            for phrase, label in PHRASES.items()
            for n in [len(phrase.split())]
            if words[k : k + n] == phrase.split()
        ]
        assert r["n_words"] == len(words)
        assert sorted(map(tuple, r["phrases"])) == sorted(want)


EXAMPLES = [
    ("This work is licensed under the GNU General Public License, version 3.", ["gpl-3"]),
    ("GNU Lesser General Public License v2.1 or later", ["lgpl-2.1"]),
    ("the General Public License", ["gpl"]),
    ("// SPDX-License-Identifier: MPL-2.0", ["mpl-2"]),
    ("Licensed under CC BY-NC-SA 4.0", ["cc-by-nc-sa"]),
    ("https://creativecommons.org/licenses/by-nd/4.0/", ["cc-by-nd"]),
    ("Unter der MIT-Lizenz, mit Dank", ["mit"]),
    ("3-Clause BSD License. All rights reserved.", ["bsd-3", "all-rights-reserved"]),
    ("He got his driving license with the band Apache in the park", []),
]


@pytest.mark.parametrize(("text", "labels"), EXAMPLES)
def test_rules_by_example(text, labels):
    found = LicenseFinder(license_rules()).find(word_text(text.encode()))
    assert [rule.label for _, _, rule in found] == labels


def test_keywords_hide_no_match():
    rules = license_rules()
    assert len(rules) > 300
    finder, ungated = LicenseFinder(rules), LicenseFinder([replace(rule, keyword=" ") for rule in rules])
    words = [w for rule in rules for w in re.sub(r"[^a-z0-9é ]", " ", re.sub(r"\w*\?|\{.*?\}", " ", rule.pattern)).split()]
    rng = random.Random(2)
    for text in [text for text, _ in EXAMPLES] + [" ".join(rng.choice(words) for _ in range(300)) for _ in range(100)]:
        held = word_text(text.encode())
        assert [(a, b, r.pattern) for a, b, r in finder.find(held)] == [(a, b, r.pattern) for a, b, r in ungated.find(held)]


def test_job_columns(spark, scratch):
    rows = [(1, "Under the MIT license. Apache 2.0 License"), (2, None), (3, "free")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r[0]: tuple(r)[1:] for r in document_licenses(spark, scratch).collect()}
    assert got == {
        1: (8, 1, 0, 0, "mit", "apache-2,mit", 1.0),
        2: (0, 0, None, None, "", "", 0.0),
        3: (1, 0, None, None, "", "", 0.0),
    }
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
