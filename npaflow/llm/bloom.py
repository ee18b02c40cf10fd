"""A blocked Bloom filter over 64-bit hashes, built on the executors.

A key sets one bit in each lane of one block, so that a lookup touches one cache
line. The filter never misses a key that it holds, and its size has a fixed bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from npaflow.llm.text import mix64

LANES = 8  # 32-bit lanes of a block; a key sets one bit in each
BITS_PER_ENTRY = 16
MOST_BLOCKS = 1 << 22  # 128 MB; a longer list only lets more false hits through

_LANE_FACTORS = mix64(np.arange(1, LANES + 1, dtype=np.uint64)) | np.uint64(1)


def _places(keys: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key's block, and its bit in every lane."""
    keys = keys.view(np.uint64)
    bits = (keys[:, None] * _LANE_FACTORS) >> np.uint64(59)
    return (keys >> np.uint64(32)).astype(np.int64) % blocks, np.uint32(1) << bits.astype(np.uint32)


def build_filter(keys: DataFrame) -> np.ndarray:
    """Blocked Bloom filter over a column of 64-bit hashes; bits are set on the executors."""
    blocks = min(MOST_BLOCKS, max(1, keys.count() * BITS_PER_ENTRY // (32 * LANES) + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, bits = _places(batch.column(0).to_numpy(), blocks)
            yield pa.RecordBatch.from_arrays([pa.array(block), *(pa.array(b.astype(np.int64)) for b in bits.T)], names=["block", *map(str, range(LANES))])

    lanes = ", ".join(f"`{k}` long" for k in range(LANES))
    rows = keys.mapInArrow(run, f"block long, {lanes}").groupBy("block").agg(*(F.bit_or(f"`{k}`") for k in range(LANES))).toArrow()
    table = np.zeros((blocks, LANES), np.uint32)
    table[rows.column(0).to_numpy()] = np.column_stack([c.to_numpy() for c in rows.columns[1:]]).astype(np.uint32)
    return table


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each key; false means that it does not."""
    block, bits = _places(keys, len(table))
    return ((table[block] & bits) == bits).all(axis=1)
