"""Whitening of embeddings by shifted Cholesky QR.

Vectors are rounded to a fixed grid first, so that their sums are exact. The
centred vectors form a tall matrix of which only Gram matrices ever leave the
executors. The Cholesky factor of a Gram matrix makes the columns nearly
orthogonal; two further passes over the solved rows remove what rounding left.
The product of the factors is the R of a QR decomposition, so its singular values
and vectors are those of all centred rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from npaflow.llm.text import read_table
from npaflow.session import materialize

GRID = 256  # steps of a vector's entries per unit
COMPONENTS = 4
# Added to the diagonal of each pass's Gram matrix, as a share of its trace: above
# rounding errors, far below any variance that matters. The first one does not
# bias the result, since the later passes see what it changed.
SHIFTS = tuple(k * np.finfo(float).eps for k in (100, 1, 1))
LEAST_SHARE = 1e-10  # of the variance; a component with less is none

_RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a column as rows; all have the same length."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _gram(vectors: DataFrame, project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the outer products of all projected vectors, added up on the executors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = project(_matrix(batch.column(0)))
                total = part.T @ part + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], names=["at", "value"])

    sums = vectors.mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value")).orderBy("at").toArrow()
    values = sums.column(1).to_numpy()
    width = round(len(values) ** 0.5)
    return values.reshape(width, width)


def _exact_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0))
                # The upper and lower halves of the numbers are added apart, so that no sum overflows.
                parts = [pa.array(v) for v in (np.arange(x.shape[1]), (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0))]
                yield pa.RecordBatch.from_arrays([*parts, pa.array(np.full(x.shape[1], len(x)))], names=["at", "upper", "lower", "n"])

    sums = vectors.mapInArrow(run, "at long, upper long, lower long, n long").groupBy("at").agg(F.sum("upper"), F.sum("lower"), F.sum("n"))
    rows = sums.orderBy("at").collect()
    return (rows[0][3] if rows else 0), [(r[1] << 32) + r[2] for r in rows]


def _wrapped(value: int) -> np.int64:
    """``value`` modulo 2^64, as a signed number."""
    return np.uint64(value % (1 << 64)).astype(np.int64)


def triangular_factor(vectors: DataFrame, mean: np.ndarray) -> tuple[np.ndarray, float]:
    """R of the QR decomposition of the centred vectors, and the sum of their squares."""
    factor, squares = np.eye(len(mean)), 0.0
    for share in SHIFTS:
        so_far = factor
        gram = _gram(vectors, lambda x: np.linalg.solve(so_far.T, (x - mean).T).T)
        squares = squares or float(np.trace(gram))
        if not squares:
            return np.zeros_like(factor), squares
        factor = np.linalg.cholesky(gram + share * np.trace(gram) * np.eye(len(mean))).T @ factor
    return factor, squares


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector's whitened components: (id, component, n, deviation, whitened, explained, identity_error).

    The components are the directions of largest variance, from 1 on, over all
    different vectors, of which there are ``n``. ``whitened`` has mean 0 and variance
    1 over these; ``explained`` is the component's share of all variance. ``deviation``
    is the squared distance from the mean, times n squared, in steps of the grid; null
    if it exceeds a long. ``identity_error`` tells how far the covariance of the
    whitened values is from the identity.

    Vectors that are null or empty, or hold a null or a number that isn't finite, are
    left out, and so are those of another length than most. Every other row has
    its rows, repeated ones too. There are fewer components if the vectors vary in fewer
    directions, and no rows at all if they don't vary.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    bad = F.exists("v", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(~bad & (F.size("v") > 0))
    fixed = usable.select("id", F.transform("v", lambda c: F.floor(c * GRID).cast("long")).alias("x"))
    usual = fixed.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    schema = f"`{id_col}` {kind}, {_RESULT}"
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = materialize(fixed.where(F.size("x") == usual["width"]), "vectors")
    different = materialize(rows.select("x").distinct(), "different-vectors")

    n, sums = _exact_sums(different)
    mean = np.array([s / n for s in sums])
    factor, squares = triangular_factor(different, mean)
    _, scale, directions = np.linalg.svd(factor)
    held = [k for k in range(min(components, len(scale))) if scale[k] ** 2 > LEAST_SHARE * squares]
    axes = directions[held].T
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(held))]) if held else axes
    axes = axes * (n**0.5 / scale[held])
    explained = scale[held] ** 2 / squares if held else np.zeros(0)
    error = float(np.abs(_gram(different, lambda x: (x - mean) @ axes) / n - np.eye(len(held))).max()) if held else 0.0
    wrapped = np.array([_wrapped(s) for s in sums])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1)) if batch.num_rows else np.zeros((0, len(mean)), np.int64)
            # Whole numbers wrap around, so that a result within range is exact whatever came before.
            deviation = ((x * _wrapped(n) - wrapped) ** 2).sum(axis=1)
            too_large = (((x - mean) * n) ** 2).sum(axis=1) >= 2.0**63
            each, times = np.repeat(np.arange(len(x)), len(held)), len(x)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, len(held) + 1, dtype=np.int32), times)),
                    pa.array(np.full(len(each), n, np.int64)),
                    pa.array(deviation[each], mask=too_large[each]),
                    pa.array(((x - mean) @ axes).reshape(-1)),
                    pa.array(np.tile(explained, times)),
                    pa.array(np.full(len(each), error)),
                ],
                names=[id_col, *(c.split()[0] for c in _RESULT.split(", "))],
            )

    return rows.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of all embeddings of a folder."""
    return whiten_vectors(read_table(spark, folder, "embeddings"))
