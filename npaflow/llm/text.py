"""Words, word hashes and bounded blocks of text, shared by the document operators.

A word is a run of characters other than space and the control characters 9 to
13, which is how ``bytes.split()`` separates words.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from npaflow.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

BLOCK_BYTES = 2 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` bears it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def first_of_each(docs: DataFrame, group: Callable[[DataFrame, str], DataFrame], id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest id, columns as they are.

    ``group`` takes the rows and the name of a column that numbers them, and returns
    (number, smallest number in its group) for each. Rows are dropped by these numbers, so
    ids may be missing or repeated: a row without an id stays only if none of its group has
    one, and of equal ids one row stays.
    """
    key = free_name(docs, "row_number")
    rows = materialize(docs.withColumn(key, F.monotonically_increasing_id()), "numbered-rows")
    linked = materialize(group(rows, key).toDF("row", "first").where("row != first"), "linked-rows")
    members = linked.union(linked.select("first", "first").distinct())
    ids = rows.select(F.col(key).alias("row"), F.col(id_col).alias("id"))
    kept = members.join(ids, "row").groupBy("first").agg(F.min_by("row", F.struct(F.isnull("id"), "id", "row")).alias("row"))
    dropped = members.join(kept, ["first", "row"], "left_anti").select(F.col("row").alias(key))
    return rows.join(dropped, key, "left_anti").select(*(rows[c] for c in docs.columns))


def text_blocks(batches: Iterable[pa.RecordBatch], column: int, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a block's texts hold about ``limit`` bytes, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 16)
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a column as UTF-8 bytes; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs ``values[start:end]``; equal runs have equal hashes wherever they stand."""
    up, down = _powers(1 << max(12, (len(values) + 1).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix64((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix64(np.arange(1, 257, dtype=np.uint64))
    if lower:
        values[65:91] = values[97:123]
    return values


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def word_hashes(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of all texts in order, and each text's number of words.

    Equal words have equal hashes in every process. ``lower`` treats A-Z as a-z.
    """
    joined = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    edge = np.flatnonzero(np.diff(_IS_SPACE[joined])) + 1
    starts, ends = edge[::2], edge[1::2]
    hashes = run_hashes(_byte_values(lower)[joined], starts, ends)
    limits = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
    return hashes, np.diff(np.searchsorted(starts, limits, side="right"), prepend=0)
