"""Previous-row values along each entity's history, without one task per large entity.

Year-over-year changes compare each row with the entity's previous row when
rows are ordered by period, then by tie-break columns (ascending, NULLs
first). Entities with few rows take a plain window each: their rows are shuffled
once and written nowhere. That would send all of a large entity's rows to one task,
so large ones are cut into slices instead:

1. rows are range-partitioned on the full order, with a number of their own as the last
   key, so that even exact copies spread over partitions. Each partition is a
   contiguous slice of that order. Slices are written once to the shared folder, since
   range bounds are sampled and must not differ between the steps that read them;
2. a window within each slice gives every row the one before it;
3. only the first row of an entity in a slice may have its previous row in the slice
   before. That row is the slice's last one, so one row per slice is carried over.

Which entities are large is told by counting rows per hash of the entity: a small table,
whatever the number of entities. Those that share a hash with a large one are sliced too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from npaflow.session import materialize

# The most rows of one entity that a window takes at once.
WINDOW_ROWS = 1 << 18

_HASHES = 1 << 16
_ROW = "_row"
_SLICE = "_slice"


def previous_in_order(
    df: DataFrame,
    values: Sequence[str],
    entity: str = "banks",
    period: str = "year",
    tie_break: Sequence[str] = (),
    prefix: str = "previous_",
    window_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """Add ``prefix + v`` for every ``v`` in ``values``: the value on the previous
    row of the same entity, ordering by ``period`` then ``tie_break`` ascending
    with NULLs first. The first row of an entity gets NULL; gaps in the period
    are not filled. Rows with a NULL entity are one entity's.

    Rows that tie on ``period`` and ``tie_break`` are further ordered by their
    remaining columns. Entities with more than ``window_rows`` rows are cut into slices.
    """
    rest = [c for c in df.columns if c not in (entity, period, *tie_break)]
    hashed = F.pmod(F.xxhash64(entity), F.lit(_HASHES))
    counts = df.groupBy(hashed.alias("hash")).agg(F.count("*").alias("n"))
    large = [r["hash"] for r in counts.where(F.col("n") > window_rows).collect()]

    history = Window.partitionBy(entity).orderBy(*[F.col(c).asc_nulls_first() for c in (period, *tie_break, *rest)])
    small = df.where(~hashed.isin(large)) if large else df
    found = small.select(*df.columns, *[F.lag(v).over(history).alias(prefix + v) for v in values])
    if not large:
        return found
    return found.unionByName(_previous_in_slices(df.where(hashed.isin(large)), values, entity, period, tie_break, rest, prefix))


def _previous_in_slices(
    df: DataFrame, values: Sequence[str], entity: str, period: str, tie_break: Sequence[str], rest: Sequence[str], prefix: str
) -> DataFrame:
    """``previous_in_order`` for entities of any size."""
    order = [F.col(c).asc_nulls_first() for c in (period, *tie_break, *rest, _ROW)]
    rows = df.withColumn(_ROW, F.monotonically_increasing_id())
    rows = rows.repartitionByRange(F.col(entity).asc_nulls_first(), *order).withColumn(_SLICE, F.spark_partition_id())
    rows = materialize(rows, "slices")

    by_entity = Window.partitionBy(_SLICE, entity).orderBy(*order)
    found = rows.withColumns({"_first": F.row_number().over(by_entity) == 1, **{prefix + v: F.lag(v).over(by_entity) for v in values}})

    # A NULL sorts below all values in a struct too, so the greatest one is the slice's last row.
    last = F.max_by(F.struct(F.col(entity).alias("entity"), *[F.col(v).alias(f"v{k}") for k, v in enumerate(values)]), F.struct(entity, period, *tie_break, *rest, _ROW))
    # One row per slice: this window orders slices, never rows.
    before = rows.groupBy(_SLICE).agg(last.alias("_last")).select(_SLICE, F.lag("_last").over(Window.orderBy(_SLICE)).alias("_before"))
    # There are no more slices than shuffle partitions, whatever the number of rows.
    found = found.join(F.broadcast(before), _SLICE)
    carried = F.col("_first") & F.col("_before").isNotNull() & F.col("_before.entity").eqNullSafe(F.col(entity))
    return found.select(
        *df.columns, *[F.when(carried, F.col(f"_before.v{k}")).otherwise(F.col(prefix + v)).alias(prefix + v) for k, v in enumerate(values)]
    )
