"""Licenses named or quoted in texts, found by ordered signature rules.

Hundreds of patterns would be slow to try on every text, so each one waits for a
keyword that few texts hold. Where the places found overlap, as "lesser general
public license" holds "general public license", the one that lies within another of
a stronger or equal rule is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from npaflow.llm.license_rules import LicenseRule, license_rules
from npaflow.llm.text import read_table, text_blocks, utf8

# Phrases that settle a license wherever they stand.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Upper-case letters become lower-case, and all ASCII characters but letters and digits a space.
_WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
_GAP = re.compile(rb"  +")

_PLACES = "array<struct<label: string, first: long, last: long, score: double>>"
_PLACES_TYPE = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())]))


def word_text(text: bytes) -> bytes:
    """The words of a text in lower case, with a space before and after each one."""
    return _GAP.sub(b" ", b" " + text.translate(_WORD_BYTES) + b" ")


def find_phrases(words: bytes, phrases: Mapping[str, str]) -> list[tuple[int, int, str]]:
    """All places (start, end, label) in ``word_text`` where a phrase stands, overlapping ones too."""
    found = []
    for phrase, label in phrases.items():
        sought = f" {phrase} ".encode()
        at = words.find(sought)
        while at >= 0:
            found.append((at + 1, at + len(sought) - 1, label))
            at = words.find(sought, at + 1)
    return sorted(found)


class LicenseFinder:
    """Finds places that match rules; of rules of equal strength, earlier ones go first."""

    def __init__(self, rules: list[LicenseRule]) -> None:
        self.by_keyword: dict[bytes, list[tuple[int, re.Pattern[bytes]]]] = {}
        self.rules = rules
        for k, rule in enumerate(rules):
            self.by_keyword.setdefault(rule.keyword.encode(), []).append((k, rule.compiled()))

    def find(self, words: bytes) -> list[tuple[int, int, LicenseRule]]:
        """Places (start, end, rule) in ``word_text`` that lie within no other of an equal or stronger rule."""
        found = []
        for keyword, patterns in self.by_keyword.items():
            if keyword in words:
                found += [(m.start(), m.end(), k) for k, pattern in patterns for m in pattern.finditer(words)]
        # What holds a place comes before it in this order.
        found.sort(key=lambda x: (x[0], -x[1], self.rules[x[2]].priority, x[2]))
        kept, reach = [], {}
        for start, end, k in found:
            rule = self.rules[k]
            if all(end > far for priority, far in reach.items() if priority <= rule.priority):
                kept.append((start, end, rule))
                reach[rule.priority] = end
        return kept


def _numbered(words: bytes, places: list[tuple[int, int, str, float]]) -> list[dict]:
    """Places in order of their start, with numbers of words instead of characters."""
    out, at, number = [], 0, -1
    for start, end, label, score in places:
        number += words.count(b" ", at, start)
        at = start
        out.append({"label": label, "first": number, "last": number + words.count(b" ", start, end), "score": score})
    return out


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = PHRASES, rules: list[LicenseRule] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Licenses in every text: (id, n_words, phrases, licenses).

    Both lists hold (label, first, last, score): the numbers of the first and last word
    of a place, from 0, and how sure it is, from 0 to 1. ``phrases`` has every place of the given
    phrases, ``licenses`` those found by the rules. Words are runs of letters and digits,
    and of all characters beyond ASCII. A null text has none. Every row gets a row.
    """
    rules = license_rules() if rules is None else rules

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = LicenseFinder(rules)
        for block in text_blocks(batches, 1):
            n_words, settled, matched = [], [], []
            for text in utf8(block.column(1)):
                words = word_text(text)
                n_words.append(words.count(b" ") - 1)
                settled.append(_numbered(words, [(a, b, label, 1.0) for a, b, label in find_phrases(words, phrases)]))
                matched.append(_numbered(words, [(a, b, rule.label, rule.score) for a, b, rule in finder.find(words)]))
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array(n_words, pa.int64()), pa.array(settled, _PLACES_TYPE), pa.array(matched, _PLACES_TYPE)],
                names=[id_col, "n_words", "phrases", "licenses"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, n_words long, phrases {_PLACES}, licenses {_PLACES}")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers, places and labels of licenses in all documents of a folder."""
    found = scan_licenses(read_table(spark, folder, "documents"))
    every = F.concat("phrases", "licenses")

    def labels(places: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    starts = F.transform("phrases", lambda p: p["first"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(F.col("phrases")).alias("base_labels"),
        labels(every).alias("labels"),
        F.coalesce(F.array_max(F.transform(every, lambda p: p["score"])), F.lit(0.0)).alias("score"),
    )
