"""Spelling variants: rare words that are one letter away from a far more frequent one.

Words are compared by how often they hold each letter. One letter put in or left
out changes these counts by a squared distance of 1, one letter replaced by 2.
The squared distances of many words at once come from one matrix product, and only
pairs at 2 or less are compared letter by letter.

Words of one length meet those of the same and of the next length. One edit leaves
the first or the second half of a word as it is, so they only need to meet within
blocks of words that begin or end alike.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from npaflow.session import materialize

SHORTEST = 7
LEAST_TIMES = 2
DOMINANCE = 10  # how many times as frequent a word's standard form must be
# A block with more words is cut into parts, each pair of which is a block of its own.
PART_WORDS = 4096
MOST_COUNTED = 500_000  # different words counted in a task before they are sent on
BUNDLE_WORDS = 1024  # small blocks are multiplied together

_RUN = re.compile("[A-Za-zÀ-ÿ]{%d,}" % SHORTEST)


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often every word of at least ``SHORTEST`` letters occurs: (word, n).

    Words are runs of Latin letters of whole texts, with A-Z in lower case. A null text has none.
    """

    def rows(total: Counter) -> pa.RecordBatch:
        words = [w.decode("latin-1") for w in total]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(list(total.values()), pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(m[0].encode("latin-1").lower() for m in _RUN.finditer(text.as_py() or ""))
                if len(total) > MOST_COUNTED:
                    yield rows(total)
                    total.clear()
        yield rows(total)

    return docs.select(text_col).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _blocks(words: DataFrame) -> DataFrame:
    """Every word in the blocks where it can meet its near ones.

    A word belongs to the blocks of its own length, and to those of the length
    below as a longer one, once by its beginning and once by its end. A block that
    was cut holds two parts, or one (``cut`` is false).
    """
    shorter = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("shorter")
    keyed = words.select("word", "n", shorter).where(F.col("shorter") >= SHORTEST).withColumn("half", F.expr("(shorter - 1) div 2"))
    keyed = keyed.selectExpr("word", "n", "shorter", "stack(2, false, left(word, half), true, right(word, half)) AS (by_end, same)")
    block = ["shorter", "by_end", "same"]
    parts = F.ceil(F.count("*") / PART_WORDS).cast("int").alias("parts")
    large = materialize(keyed.groupBy(*block).agg(parts).where("parts > 1"), "large-blocks")
    placed = keyed.join(large, block, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    name = F.concat_ws(" ", *block, F.least("part", "other"), F.greatest("part", "other"))
    return placed.select(name.alias("block"), "word", "n", "shorter", "by_end", "part", (F.col("part") != F.col("other")).alias("cut"))


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each word holds each letter; accented letters share six columns."""
    row, at = np.nonzero(codes)
    letter = codes[row, at].astype(np.int64)
    letter = np.where(letter < 128, letter - 97, 26 + letter % 6)
    return np.bincount(row * 32 + letter, minlength=len(codes) * 32).reshape(-1, 32).astype(np.float32)


def near_pairs(words: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs i < j of words of one block that differ by exactly one edit, and how many letters they begin with in common.

    ``words`` are Latin-1 byte strings, all different within a block.
    """
    codes = words.view(np.uint8).reshape(len(words), -1)
    counts = _letter_counts(codes)
    squares, one = (counts**2).sum(axis=1)[:, None], np.ones((len(words), 1), np.float32)
    left, right = np.hstack([-2 * counts, squares, one]), np.hstack([counts, one, squares])
    first, second = [], []
    for low in range(0, len(words), BUNDLE_WORDS):
        # Squared distances of some words to all from there on.
        i, j = np.nonzero(left[low : low + BUNDLE_WORDS] @ right[low:].T < 2.5)
        keep = (i < j) & (block[low + i] == block[low + j])
        first.append(low + i[keep])
        second.append(low + j[keep])
    i, j = np.concatenate(first), np.concatenate(second)
    size = np.count_nonzero(codes, axis=1)
    backwards = np.zeros_like(codes)
    row, at = np.nonzero(codes)
    backwards[row, size[row] - 1 - at] = codes[row, at]
    # Different words differ somewhere, if only in that one of them has ended.
    begin, end = ((letters[i] != letters[j]).argmax(axis=1) for letters in (codes, backwards))
    near = (begin + end >= np.maximum(size[i], size[j]) - 1) & (abs(size[i] - size[j]) <= 1)
    return i[near], j[near], begin[near]


def _compare(rows: pa.Table) -> pa.RecordBatch:
    """Near words of some whole blocks, each pair from both sides."""
    block, shorter, by_end, part, cut = (
        rows.column(c).combine_chunks().to_numpy(zero_copy_only=False) for c in ("block", "shorter", "by_end", "part", "cut")
    )
    words = np.array([w.encode("latin-1") for w in rows.column("word").to_pylist()])
    i, j, begin = near_pairs(words, np.cumsum(block != np.roll(block, 1)))
    size = np.char.str_len(words)
    # Two longer words meet in the blocks of their own length, two of the same part in
    # that part's own block, and two that begin alike far enough by their beginnings.
    new = (np.minimum(size[i], size[j]) == shorter[i]) & (~cut[i] | (part[i] != part[j])) & ~(by_end[i] & (begin >= (shorter[i] - 1) // 2))
    one, other = (pa.array(np.concatenate(x)) for x in ((i[new], j[new]), (j[new], i[new])))
    columns = [rows.column(c).combine_chunks().take(k) for c, k in (("word", one), ("word", other), ("n", other))]
    return pa.RecordBatch.from_arrays(columns, names=["word", "near", "near_n"])


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare rows that come sorted by block, several small blocks at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        rows = pa.Table.from_batches(held)
        if rows.num_rows < BUNDLE_WORDS:
            continue
        block = rows.column("block").combine_chunks().to_numpy(zero_copy_only=False)
        start, edges = 0, np.flatnonzero(block[1:] != block[:-1]) + 1
        for end in edges:  # the last block may go on in the next batch
            if end - start >= BUNDLE_WORDS or end == edges[-1]:
                yield _compare(rows.slice(start, end - start))
                start = end
        held = rows.slice(start).to_batches()
    if held and sum(b.num_rows for b in held):
        yield _compare(pa.Table.from_batches(held))


def near_words(words: DataFrame) -> DataFrame:
    """Every word with each word one edit away: (word, near, near_n)."""
    blocks = _blocks(words).repartition("block").sortWithinPartitions("block")
    return blocks.mapInArrow(_compare_blocks, "word string, near string, near_n long")


def _follow(forms: DataFrame) -> DataFrame:
    """Where each word's forms lead to in the end: (word, root).

    Each form is ``DOMINANCE`` times as frequent as the last, so there are few steps,
    and each round doubles those taken.
    """
    roots = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        roots = materialize(roots, "roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))


def group_spellings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Standard forms of all words: (word, form, root, n, n_near, form_n).

    A word's form is the most frequent word that is one edit away (the first by code
    point among equals), if it is ``DOMINANCE`` times as frequent; ``root`` is where
    following the forms ends, or the word itself. ``n`` counts the word, ``n_near`` the
    words one edit away. Words that occur once are left out. Null and empty texts have no
    words; repeated rows count again. An empty table gives an empty result.
    """
    words = materialize(count_words(docs, text_col).where(F.col("n") >= LEAST_TIMES), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = words.join(near, "word", "left").withColumn("clear", -F.col("best.n") >= DOMINANCE * F.col("n"))
    form, form_n = F.when(F.col("clear"), F.col("best.word")), F.when(F.col("clear"), -F.col("best.n"))
    found = materialize(found.select("word", form.alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form_n.alias("form_n")), "forms")
    roots = _follow(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

