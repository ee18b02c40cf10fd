"""Language identification by naive Bayes over hashed character n-grams.

Letters are lower-cased and everything else counts as one space, so that n-grams
of one to three characters describe words and their edges. The log-probabilities
of all n-gram buckets in all languages form one matrix of fixed size, which every
executor gets. A text's score is the sum of the rows of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from npaflow.llm.text import read_table, text_blocks

BUCKETS = 1 << 16
LONGEST = 3
SAMPLE_PER_LANGUAGE = 5000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or 32 if it is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of all texts in a row, and each text's number of them.

    A text without letters has none. Behind its end, a text goes on with spaces.
    """
    codes = _letters()[np.frombuffer((" ".join(texts) + " ").encode("utf-32-le"), np.uint32)]
    ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
    keep = codes != 32
    keep[1:] |= keep[:-1]  # one space after each word
    kept = np.concatenate([[0], np.cumsum(keep)])[ends]
    codes = codes[keep].astype(np.uint32)
    grams, key = [], np.zeros(len(codes), np.uint32)
    for n in range(1, LONGEST + 1):
        ahead = np.concatenate([codes[n - 1 :], np.full(min(n - 1, len(codes)), 32, np.uint32)])
        for k in range(1, n):
            ahead[kept[kept >= k] - k] = 32
        key = key * np.uint32(0x01000193) ^ ahead
        mixed = (key ^ (key >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        grams.append((mixed ^ np.uint32(n)) >> np.uint32(16))
    return np.stack(grams, axis=1).reshape(-1).astype(np.int64) % BUCKETS, np.diff(kept, prepend=0) * LONGEST


@dataclass(frozen=True)
class LanguageModel:
    """``log_probability[bucket, k]`` of language ``names[k]``."""

    names: tuple[str, ...]
    log_probability: np.ndarray


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Count n-grams on about ``per_language`` labelled texts of every language.

    Rows without text or language are left out. The counts are summed on the
    executors; what comes back is bounded by buckets times languages.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = dict(labelled.groupBy("lang").count().collect())
    names = tuple(sorted(sizes))
    if not names:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32))
    sample = labelled.sampleBy("lang", {name: min(1.0, per_language / n) for name, n in sizes.items()}, seed=1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(names), BUCKETS), np.int64)
        for block in text_blocks(batches, 0):
            buckets, sizes = ngram_buckets(block.column(0).to_pylist())
            of_text = np.array([names.index(x) for x in block.column(1).to_pylist()])
            counts += np.bincount(np.repeat(of_text, sizes) * BUCKETS + buckets, minlength=counts.size).reshape(counts.shape)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts.reshape(-1)[at])], names=["at", "n"])

    sums = sample.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(len(names) * BUCKETS)
    counts[sums["at"].to_numpy()] += sums["n"].to_numpy()
    counts = counts.reshape(len(names), BUCKETS)
    return LanguageModel(names, np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32).copy())


def score_languages(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Each text's most probable language (-1 without letters) and its probability."""
    buckets, sizes = ngram_buckets(texts)
    best, chance = np.full(len(texts), -1), np.zeros(len(texts))
    filled = np.flatnonzero(sizes)
    if len(filled) and model.names:
        starts = (np.cumsum(sizes) - sizes)[filled]
        # One language at a time, so that memory doesn't grow with their number.
        sums = np.stack([np.add.reduceat(column[buckets], starts, dtype=np.float64) for column in model.log_probability.T], axis=1)
        sums -= sums.max(axis=1, keepdims=True)
        best[filled] = sums.argmax(axis=1)
        chance[filled] = 1 / np.exp(sums).sum(axis=1)
    return best, chance


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every text: (id, lang_pred, score).

    ``score`` is the probability among the model's languages. A text without a
    letter, or null, is ``und`` with score 0. Equal probabilities go to the first
    language by name; every row gets a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*shared.value.names, UNKNOWN]
        for block in text_blocks(batches, 1, 1 << 20):
            best, chance = score_languages([t or "" for t in block.column(1).to_pylist()], shared.value)
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array([names[k] for k in best], pa.string()), pa.array(chance)], names=[id_col, "lang_pred", "score"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, lang_pred string, score double")


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document's language is kept from training: a fifth of all, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned from those that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
