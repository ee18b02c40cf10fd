"""Language-model scores of documents by stupid backoff over the corpus's own word pairs.

A word scores ``log(count(previous, word) / count(previous))``, where the pairs of
the document itself do not count. A pair that no other document has backs off to
the word's own frequency at a discount. A document's first word is paired with
the start, which every document has once. All counts cover all documents.

The scores are a join of every document's word pairs with a table of pair counts.
Pairs are sent to partitions by hash, many documents' pairs packed into one row.
Each partition counts its pairs, looks them up at once, and sends back one sum for
each document. Pairs of very frequent words are counted beforehand in a table of
fixed size that every executor gets, so that no pair's rows pile up in one partition.

Every executor also gets the counts of the most frequent words. All occurrences of
any other word are sent to one partition by the word's hash, which counts them
there: once with the words before it, once with the words after it. Together the
two places know all that the score of a pair needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from npaflow.llm.text import mix64, read_table, text_blocks, utf8, word_hashes
from npaflow.session import materialize

VOCABULARY = 1 << 20  # words whose counts every executor gets; rarer ones are counted where they are sent
HEAD = 2048
BACKOFF = 0.4
WORDS_PER_PART = 4_000_000

# A rare word's neighbour is its number, or its hash under the mark RARE. AFTER marks
# the neighbours that follow the word; among them, number 0 is the end of a document.
AFTER, RARE = np.uint64(1 << 63), np.uint64(1 << 62)


@dataclass(frozen=True)
class Words:
    """The most frequent words by hash, with counts.

    Number 0 stands for any other word, its count is that of all of them together.
    The last number is the start of a document.
    """

    hashes: np.ndarray
    counts: np.ndarray
    head: np.ndarray

    @property
    def total(self) -> int:
        return int(self.counts[:-1].sum())

    def number(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.hashes, hashes)
        at[at == len(self.hashes)] = 0
        return np.where(self.hashes[at] == hashes, at + 1, 0) if len(self.hashes) else np.zeros(len(hashes), np.int64)

    def score(self, others: np.ndarray, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Log score of pairs that occur ``others`` times elsewhere, given the counts of their two words."""
        backed_off = np.log(BACKOFF * np.maximum(word, 1) / max(1, self.total))
        return np.where(others > 0, np.log(np.maximum(others, 1) / np.maximum(before, 1)), backed_off)


def _pair_up(block: pa.RecordBatch, column: int, words: Words) -> tuple[np.ndarray, ...]:
    """Number of every word, of the word before it, of its document, the documents' sizes, and the words' hashes.

    The first word of a document follows its start.
    """
    hashes, sizes = word_hashes(utf8(block.column(column)), lower=True)
    word = words.number(hashes)
    before = np.concatenate([[0], word[:-1]]) if len(word) else word
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = len(words.counts) - 1
    return word, before, np.repeat(np.arange(len(sizes)), sizes), sizes, hashes


def count_words(texts: DataFrame) -> Words:
    """Count all words of a column of texts and keep the most frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        waiting: list[np.ndarray] = []

        def merge() -> tuple[np.ndarray, np.ndarray]:
            new, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *waiting]), return_counts=True)
            waiting.clear()
            both, at = np.unique(np.concatenate([kept, new]), return_inverse=True)
            return both, np.bincount(at, np.concatenate([counts, times]), minlength=len(both)).astype(np.int64)

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(kept.view(np.int64)), pa.array(counts)], names=["word", "n"])

        for block in text_blocks(batches, 0):
            waiting.append(word_hashes(utf8(block.column(0)), lower=True)[0])
            if sum(map(len, waiting)) > 2_000_000:
                kept, counts = merge()
                if len(kept) > 2_000_000:
                    yield rows()
                    kept, counts = kept[:0], counts[:0]
        kept, counts = merge()
        yield rows()

    found = texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = materialize(found, "word-counts")
    # The least count that keeps the vocabulary within its size.
    by_count = found.groupBy("n").agg(F.count("*").alias("types")).orderBy(F.desc("n")).toArrow()
    fits = np.cumsum(by_count["types"].to_numpy()) <= VOCABULARY
    least = int(by_count["n"].to_numpy()[fits][-1]) if fits.any() else 1 << 62
    top = found.where(F.col("n") >= least).orderBy("word").toArrow()
    rare = found.where(F.col("n") < least).agg(F.coalesce(F.sum("n"), F.lit(0))).first()
    hashes, counts = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(hashes)
    counts = np.concatenate([[rare[0]], counts[order], [texts.count()]]).astype(np.int64)
    head = np.full(len(counts), -1, np.int32)
    first = 1 + np.argsort(-counts[1:], kind="stable")[:HEAD]
    head[first] = np.arange(len(first))
    return Words(hashes[order], counts, head)


def _count_head_pairs(texts: DataFrame, shared) -> np.ndarray:
    """How often each of the most frequent words follows each other one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(HEAD * HEAD, np.int64)
        for block in text_blocks(batches, 0):
            word, before, *_ = _pair_up(block, 0, shared.value)
            a, b = shared.value.head[before], shared.value.head[word]
            np.add.at(counts, (a * HEAD + b)[(a >= 0) & (b >= 0)], 1)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], names=["at", "n"])

    rows = texts.mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(HEAD * HEAD, np.int64)
    counts[rows["at"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _own_count(*keys: np.ndarray) -> np.ndarray:
    """For each row, the number of rows with the same keys; equal rows stand together."""
    if not len(keys[0]):
        return np.zeros(0, np.int64)
    new = np.concatenate([[True], np.any([k[1:] != k[:-1] for k in keys], axis=0)])
    size = np.diff(np.flatnonzero(new), append=len(new))
    return np.repeat(size, size)


def _rare_pairs(word: np.ndarray, before: np.ndarray, document: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """All rare words with the word before and what comes after: hash, neighbour and document."""

    def neighbour(number: np.ndarray, hashed: np.ndarray) -> np.ndarray:
        return np.where(number > 0, number.astype(np.uint64), hashed >> np.uint64(2) | RARE)

    second, first = np.flatnonzero(word == 0), np.flatnonzero(before == 0)
    last = second[np.diff(document, append=-1)[second] != 0]
    return (
        np.concatenate([hashes[second], hashes[first - 1], hashes[last]]),
        np.concatenate([neighbour(before[second], hashes[second - 1]), neighbour(word[first], hashes[first]) | AFTER, np.full(len(last), AFTER)]),
        np.concatenate([document[second], document[first], document[last]]),
    )


def _score_rare(rare: np.ndarray, neighbour: np.ndarray, document: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Documents and log scores of the pairs of rare words, given all occurrences of these words.

    Two rare words meet in two places. The first one's scores the pair if it occurs
    elsewhere, the second one's if it does not.
    """
    order = np.lexsort((document, neighbour, rare))
    rare, neighbour, document = rare[order], neighbour[order], document[order]
    after = neighbour & AFTER > 0
    others = _own_count(rare, neighbour) - _own_count(rare, neighbour, document)
    own, both = _own_count(rare, after), neighbour & RARE > 0
    other = words.counts[np.where(both, 0, neighbour & ~AFTER).astype(np.int64)]
    score = words.score(others, np.where(after, own, other), np.where(after, other, own))
    counted = (neighbour != AFTER) & (~both | (after == (others > 0)))
    return document[counted], score[counted]


def _unpack(rows: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The documents of all pairs, numbered over all rows, and how many numbers each row has."""
    lengths = [len(x) // np.dtype(kind).itemsize for x in rows["a"].to_pylist()]
    of = [np.frombuffer(x, np.uint16 if len(x) == 2 * n else np.uint32) for x, n in zip(rows["c"].to_pylist(), lengths)]
    widths = np.array([int(x.max()) + 1 for x in of], np.int64)
    return np.concatenate([np.zeros(0, np.int64), *(x + s for x, s in zip(of, np.cumsum(widths) - widths))]).astype(np.int64), widths


def score_fluency(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text: (id, n_words, log_score).

    ``log_score`` is the mean natural logarithm of a word's score; higher means
    more like the rest of the documents. Words ignore the case of A-Z. A text
    without words, or null, has a null score. Every row gets a row, and a
    repeated row counts as another document.
    """
    context = docs.sparkSession.sparkContext
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(text_col)
    words = context.broadcast(count_words(texts))
    head_pairs = context.broadcast(_count_head_pairs(texts, words))
    parts = max(1, -(-words.value.total // WORDS_PER_PART))

    def cut(part: np.ndarray, document: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
        """For each part that has pairs: its number, and the bytes of the columns and of the documents."""
        order = np.argsort(part, kind="stable")
        limits = np.searchsorted(part[order], np.arange(parts + 1))
        sorted_columns = [c[order] for c in (*columns, document)]
        for p in np.flatnonzero(np.diff(limits)).tolist():
            yield p, *(c[limits[p] : limits[p + 1]].tobytes() for c in sorted_columns)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each block one row with its ids and the sums already known, and rows of pairs for each part."""
        task = TaskContext.get().partitionId() << 32
        for k, block in enumerate(text_blocks(batches, 1)):
            word, before, document, sizes, hashes = _pair_up(block, 1, words.value)
            counts, small = words.value.counts, np.uint16 if len(sizes) <= 1 << 16 else np.uint32
            a, b = words.value.head[before], words.value.head[word]
            known = np.flatnonzero((a >= 0) & (b >= 0))
            pair = a[known].astype(np.int64) * HEAD + b[known]
            order = np.argsort(document[known] * (HEAD * HEAD) + pair)
            known, pair = known[order], pair[order]
            others = head_pairs.value[pair] - _own_count(document[known], pair)
            sums = np.bincount(document[known], words.value.score(others, counts[before[known]], counts[word[known]]), minlength=len(sizes))
            rest = np.flatnonzero(((a < 0) | (b < 0)) & (before > 0) & (word > 0))
            pair = before[rest].astype(np.uint64) << np.uint64(21) | word[rest].astype(np.uint64)
            part = (mix64(pair) % np.uint64(parts)).astype(np.int64)
            rows = [(p, False, *x) for p, *x in cut(part, document[rest].astype(small), pair.astype(np.uint32), (pair >> np.uint64(32)).astype(np.uint16))]
            rare, neighbour, of = _rare_pairs(word, before, document, hashes)
            part = (mix64(rare) % np.uint64(parts)).astype(np.int64)
            rows += [(p, True, *x) for p, *x in cut(part, of.astype(small), rare, neighbour)]
            part, is_rare, first, second, third = zip(((task + k) % parts, False, sums.tobytes(), sizes.astype(np.int64).tobytes(), None), *rows)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(part, pa.int64()),
                    pa.array([task + k] * len(part), pa.int64()),
                    pa.array([block.column(0).to_pylist(), *[None] * len(rows)], pa.list_(block.schema.field(0).type)),
                    pa.array(is_rare, pa.bool_()),
                    *(pa.array(x, pa.binary()) for x in (first, second, third)),
                ],
                names=["part", "block", "ids", "rare", "a", "b", "c"],
            )

    def look_up(table: pa.Table) -> pa.Table:
        """Count a part's pairs and sum the scores of each block's documents."""

        def answer(rows: pa.Table, document: np.ndarray, score: np.ndarray, widths: np.ndarray) -> pa.Table:
            sums = np.bincount(document, score, minlength=int(widths.sum()))
            sums = [x.astype(np.float32).tobytes() for x in np.split(sums, np.cumsum(widths)[:-1])] if len(widths) else []
            return pa.table({"block": rows["block"], "ids": pa.nulls(len(sums), table["ids"].type), "a": pa.array(sums, pa.binary()), "b": pa.nulls(len(sums), pa.binary())})

        counts = words.value.counts
        pairs = table.filter(pc.and_(pc.is_null(table["ids"]), pc.invert(table["rare"])))
        document, widths = _unpack(pairs, np.uint32)
        low = np.frombuffer(b"".join(pairs["a"].to_pylist()), np.uint32)
        high = np.frombuffer(b"".join(pairs["b"].to_pylist()), np.uint16)
        pair = high.astype(np.uint64) << np.uint64(32) | low
        order = np.argsort(pair, kind="stable")  # leaves each pair's documents in order
        pair, document = pair[order], document[order]
        others = _own_count(pair) - _own_count(document, pair)
        before, word = (pair >> np.uint64(21)).astype(np.int64), (pair & np.uint64((1 << 21) - 1)).astype(np.int64)
        frequent = answer(pairs, document, words.value.score(others, counts[before], counts[word]), widths)

        pairs = table.filter(table["rare"])
        document, widths = _unpack(pairs, np.uint64)
        rare, neighbour = (np.frombuffer(b"".join(pairs[c].to_pylist()), np.uint64) for c in "ab")
        others = answer(pairs, *_score_rare(rare, neighbour, document, words.value), widths)
        return pa.concat_tables([frequent, others, table.filter(pc.is_valid(table["ids"])).select(["block", "ids", "a", "b"])])

    def add_up(table: pa.Table) -> pa.Table:
        """Add a block's sums, document by document."""
        own = table.filter(pc.is_valid(table["ids"]))
        ids = own["ids"].combine_chunks().flatten()
        sizes, total = np.frombuffer(own["b"][0].as_py(), np.int64), np.frombuffer(own["a"][0].as_py()).copy()
        for x in table.filter(pc.is_null(table["ids"]))["a"].to_pylist():
            part = np.frombuffer(x, np.float32)
            total[: len(part)] += part
        mean = pa.array(total / np.maximum(sizes, 1), mask=sizes == 0)
        return pa.table({id_col: ids, "n_words": pa.array(sizes), "log_score": mean})

    sent = docs.select(id_col, text_col).mapInArrow(send, f"part long, block long, ids array<{kind}>, rare boolean, a binary, b binary, c binary")
    summed = sent.groupBy("part").applyInArrow(look_up, f"block long, ids array<{kind}>, a binary, b binary")
    return summed.groupBy("block").applyInArrow(add_up, f"`{id_col}` {kind}, n_words long, log_score double")


def document_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """Fluency scores of all documents of a folder against all of them."""
    return score_fluency(read_table(spark, folder, "documents"))
