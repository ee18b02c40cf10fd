"""Quality grades by ordinal regression over hashed text features.

Graded ratings are ordered, so one score per text is compared with rising
thresholds: P(grade > k) = sigmoid(score - threshold[k]). All grades share the
score's weights. The model gives a text's expected grade and the probability
that it is at least good enough, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from npaflow.llm.text import mix64, read_table, text_blocks, utf8, word_hashes

BUCKETS = 1 << 18
SAMPLE_PER_GRADE = 6000
STEPS = 200
PENALTY = 3e-4

_LETTERS = bytes(i for i in range(256) if i >= 128 or chr(i).isalnum())
_WORDS = bytes(i if i in _LETTERS else 32 for i in range(256))
_SIGNS = bytes(32 if i in _LETTERS else i for i in range(256))


def text_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature buckets of all texts in a row, and each text's number of them.

    Features are a text's words (A-Z lower-cased), its runs of other signs, the
    words that it repeats eight times or more, and how varied its words are.
    """
    words, word_counts = word_hashes([t.translate(_WORDS) for t in texts], lower=True)
    signs, sign_counts = word_hashes([t.translate(_SIGNS) for t in texts])
    word_ends, sign_ends = np.cumsum(word_counts), np.cumsum(sign_counts)
    found = []
    for i, (n, m) in enumerate(zip(word_counts, sign_counts)):
        own, times = np.unique(words[word_ends[i] - n : word_ends[i]], return_counts=True)
        variety = np.array([10 * len(own) // max(1, n)], np.uint64)
        own = np.concatenate([own, mix64(own[times >= 8] + np.uint64(1)), signs[sign_ends[i] - m : sign_ends[i]], mix64(variety)])
        found.append(np.unique((own >> np.uint64(46)).astype(np.int32)))
    return np.concatenate([*found, np.zeros(0, np.int32)]), np.array([len(x) for x in found], np.int64)


@dataclass(frozen=True)
class GradeModel:
    """Weights of the feature buckets, and the rising thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """P(grade > k) of every text, one column per threshold."""
        total = np.concatenate([[0.0], np.cumsum(self.weights[features], dtype=np.float64)])
        ends = np.cumsum(counts)
        return _sigmoid((total[ends] - total[ends - counts])[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_grades(features: np.ndarray, counts: np.ndarray, grades: np.ndarray, shares: np.ndarray) -> GradeModel:
    """Maximum penalised likelihood of the cumulative-link model, by Adam over all given texts.

    Texts are weighted so that each grade has its share among all rated
    documents, whatever its part of the sample.
    """
    n_grades = len(shares)
    rows = np.repeat(np.arange(len(counts)), counts)
    # The thresholds are a first value and positive distances.
    values = np.concatenate([np.zeros(BUCKETS), [-1.0], np.zeros(max(0, n_grades - 2))])
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    balance = (shares * len(grades) / np.maximum(1, np.bincount(grades, minlength=n_grades)))[grades]
    for step in range(1, STEPS + 1):
        distances = np.exp(values[BUCKETS + 1 :])
        thresholds = values[BUCKETS] + np.concatenate([[0.0], np.cumsum(distances)])
        score = np.bincount(rows, values[features], minlength=len(counts))
        above = np.column_stack([np.ones(len(counts)), _sigmoid(score[:, None] - thresholds), np.zeros(len(counts))])
        change = above * (1 - above)
        at = np.arange(len(counts))
        chance = np.maximum(above[at, grades] - above[at, grades + 1], 1e-12)
        low, high = change[at, grades] / chance * balance, change[at, grades + 1] / chance * balance
        by_threshold = np.zeros((len(counts), n_grades + 1))
        by_threshold[at, grades] -= low
        by_threshold[at, grades + 1] += high
        by_threshold = by_threshold[:, 1:n_grades].sum(axis=0)
        gradient = np.concatenate([
            np.bincount(features, (low - high)[rows], minlength=BUCKETS) - PENALTY * len(counts) * values[:BUCKETS],
            [by_threshold.sum()],
            [by_threshold[k + 1 :].sum() * distances[k] for k in range(n_grades - 2)],
        ]) / max(1, len(counts))
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient**2
        values += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    thresholds = values[BUCKETS] + np.concatenate([[0.0], np.cumsum(np.exp(values[BUCKETS + 1 :]))])
    return GradeModel(values[:BUCKETS].astype(np.float32), thresholds)


def learn_grades(docs: DataFrame, ratings: DataFrame, n_grades: int, id_col: str = "doc_id", text_col: str = "text", per_grade: int = SAMPLE_PER_GRADE) -> GradeModel:
    """Fit a model on about ``per_grade`` rated documents of each grade.

    ``ratings`` has the id and a grade from 0 to ``n_grades`` - 1; rows without
    either are left out. The sample's size bounds what is broadcast and collected.
    """
    ratings = ratings.toDF("rated_id", "grade").where(f"rated_id IS NOT NULL AND grade BETWEEN 0 AND {n_grades - 1}")
    sizes = dict(ratings.groupBy("grade").count().collect())
    sample = ratings.sampleBy("grade", {g: min(1.0, per_grade / n) for g, n in sizes.items()}, seed=1)
    texts = docs.select(F.col(id_col).alias("rated_id"), F.col(text_col).alias("rated_text")).join(F.broadcast(sample), "rated_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, 1):
            features, counts = text_features(utf8(block.column(1)))
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([block.column(0), pa.ListArray.from_arrays(offsets, pa.array(features))], names=["grade", "features"])

    shares = np.array([sizes.get(g, 0) for g in range(n_grades)]) / max(1, sum(sizes.values()))
    rows = texts.select(F.col("grade").cast("long"), "rated_text").mapInArrow(run, "grade long, features array<int>").toArrow()
    found = rows["features"].combine_chunks()
    return fit_grades(found.flatten().to_numpy(), found.value_lengths().to_numpy().astype(np.int64), rows["grade"].to_numpy(), shares)


def grade_documents(docs: DataFrame, model: GradeModel, least: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Grade every text: (id, expected_grade, tail_probability, kept).

    ``tail_probability`` is that of grade ``least`` or better; ``kept`` whether it
    is at least one half. A null text is graded as an empty one. Every row gets a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, 1):
            above = shared.value.above(*text_features(utf8(block.column(1))))
            tail = above[:, least - 1]
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array(above.sum(axis=1)), pa.array(tail), pa.array(tail >= 0.5)],
                names=[id_col, "expected_grade", "tail_probability", "kept"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, expected_grade double, tail_probability double, kept boolean")


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grades of all documents: 0 toxic, 1 poor, 2 good; good ones are kept."""
    labels = read_table(spark, folder, "labels")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    docs = read_table(spark, folder, "documents")
    return grade_documents(docs, learn_grades(docs, labels.select("doc_id", grade), 3), least=2)
