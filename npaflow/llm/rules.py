"""Quality rules applied as a short-circuit cascade.

Every rule looks at one document and may reject it. A document that one rule
rejects needs no other, so the cascade first measures on a sample what each
rule costs and how much it rejects, and then runs the rules by rejections per
second. The order changes the time, never the verdict.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from npaflow.llm.text import free_name, read_table, text_blocks

SYMBOLS = "#*$%&|<>"
_SYMBOL = re.compile("[" + re.escape(SYMBOLS) + "]")
_BLANK = re.compile(r"[\x20\x09-\x0D]")
_UPPER_WORD = re.compile(r"[A-ZÀ-ÖØ-Þ]{2,}")
_BARE_WORD = re.compile(rb"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0DA-Za-z\x80-\xff]+(?![^\x20\x09-\x0D])")


class TextStats:
    """Measures of one text, each computed when first asked for."""

    def __init__(self, text: str | None) -> None:
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points inside words."""
        t = self.text
        return len(t) - sum(map(t.count, " \t\n\x0b\x0c\r"))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_lines(self) -> int:
        return sum(1 for line in self.text.split("\n") if line.encode().strip())

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = self.text.split("\n")
        if len(set(lines)) == len(lines):
            return 0
        return sum(n - 1 for line, n in Counter(lines).items() if n > 1 and line.encode().strip())

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that occur twice or more."""
        w = self.words
        windows = list(zip(w, w[1:], w[2:]))
        if len(set(windows)) == len(windows):
            return 0
        often = {x for x, n in Counter(windows).items() if n > 1}
        covered, end = 0, 0
        for i, window in enumerate(windows):
            if window in often:
                covered += i + 3 - max(i, end)
                end = i + 3
        return covered

    @cached_property
    def n_upper_words(self) -> int:
        """Runs of two or more capital letters."""
        return len(_UPPER_WORD.findall(self.text))

    @cached_property
    def n_bare_words(self) -> int:
        """Words without any letter."""
        return len(_BARE_WORD.findall(self.text.encode()))


@dataclass(frozen=True)
class Rule:
    """``rejects`` says whether a document with these measures is to go."""

    name: str
    rejects: Callable[[TextStats], bool]


BASE_RULES = (
    Rule("few_words", lambda s: s.n_words < 50),
    Rule("repeated_words", lambda s: 100 * s.n_repeat_words > 50 * s.n_words),
)
RULES = (
    *BASE_RULES,
    Rule("many_symbols", lambda s: s.n_symbols > 0.2 * s.n_words),
    Rule("shouting", lambda s: s.n_upper_words > 0.3 * s.n_words),
    Rule("words_without_letters", lambda s: s.n_bare_words > 0.3 * s.n_words),
    Rule("odd_word_length", lambda s: not 2 * s.n_words <= s.word_chars <= 15 * s.n_words),
    Rule("repeated_lines", lambda s: s.n_dup_lines > 0.5 * s.n_lines),
)


def rank_rules(docs: DataFrame, rules: Iterable[Rule] = RULES, text_col: str = "text", sample_rows: int = 2000) -> tuple[Rule, ...]:
    """Order ``rules`` by rejections per second, measured on about ``sample_rows`` documents.

    The executors time the rules; only one row per rule and task comes back.
    """
    rules = tuple(rules)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected = [0.0] * len(rules), [0] * len(rules)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for k, rule in enumerate(rules):
                    began = time.perf_counter()
                    rejected[k] += bool(rule.rejects(TextStats(text)))
                    spent[k] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({"k": range(len(rules)), "spent": spent, "rejected": rejected})

    total = docs.count()
    sample = docs.select(text_col).sample(fraction=min(1.0, sample_rows / max(total, 1)), seed=1)
    sums = sample.mapInArrow(measure, "k long, spent double, rejected long").groupBy("k").agg(F.sum("spent"), F.sum("rejected"))
    gain = {k: n / max(s, 1e-9) for k, s, n in sums.collect()}
    return tuple(rules[k] for k in sorted(range(len(rules)), key=lambda k: (-gain.get(k, 0.0), k)))


def passes(stats: TextStats, ranked: Iterable[Rule]) -> bool:
    """Whether no rule rejects the document; the first rejection ends the cascade."""
    return not any(rule.rejects(stats) for rule in ranked)


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_quality(docs: DataFrame, rules: Iterable[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict of every document: (id, measures, base_failed, kept).

    ``base_failed`` tells whether the document has fewer than 50 words or more
    than half of them in repeated three-word windows; ``kept`` whether it passes
    these and all ``rules``. A null text has no words and fails. Every row gets a
    row, repeated rows and rows without an id too.
    """
    ranked = rank_rules(docs, rules, text_col)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, 1):
            rows = []
            for text in block.column(1).to_pylist():
                stats = TextStats(text)
                failed = any(rule.rejects(stats) for rule in BASE_RULES)
                rows.append((*(getattr(stats, m) for m in MEASURES), failed, not failed and passes(stats, ranked)))
            columns = [pa.array(c, pa.int64()) for c in list(zip(*rows))[:5]] + [pa.array(c, pa.bool_()) for c in list(zip(*rows))[5:]]
            yield pa.RecordBatch.from_arrays([block.column(0), *columns], names=[id_col, *MEASURES, "base_failed", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, " + ", ".join(f"{m} long" for m in MEASURES) + ", base_failed boolean, kept boolean"
    return docs.select(id_col, text_col).mapInArrow(judge, schema)


def keep_good(docs: DataFrame, rules: Iterable[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass all rules, cheapest rejections first; columns as they are."""
    ranked = rank_rules(docs, rules, text_col)

    @F.arrow_udf("boolean")
    def passing(texts: pa.Array) -> pa.Array:
        return pa.array([passes(TextStats(t), ranked) for t in texts.to_pylist()], pa.bool_())

    name = free_name(docs, "passing")
    return docs.withColumn(name, passing(text_col)).where(F.col(name)).drop(name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdicts of all documents of a folder."""
    return judge_quality(read_table(spark, folder, "documents"))
