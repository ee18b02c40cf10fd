"""Operators over document order: line numbers, year blocks, fills.

A raw report is a sequence of lines per file. The year is written once at the
top of each block, and each segment's banks are followed by a subtotal line.
Recovering the year (a forward fill) and the segment from the next subtotal
(a backward fill) are running computations along each file.

A plain ``Window.partitionBy(file).orderBy(line)`` would put a whole file in
one task, and one consolidated file can hold a large share of all lines. So
each file is cut into buckets of at most ``bucket_lines`` consecutive line ids:

1. every bucket is processed as its own window partition (bounded size);
2. a small per-bucket summary (line count, marker count, last marker) is an
   aggregate over three narrow columns; Catalyst computes it from its own
   columnar scan with map-side partial aggregation, so only one row per bucket
   and task is shuffled;
3. a window over the summary, one row per bucket, carries values across
   buckets, and is joined back on ``(file, bucket)``, the partitioning the
   lines already have (adaptive execution broadcasts the summary when small).

The wide lines are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from npaflow.functions.names import name_key, trim_spaces
from npaflow.functions.rules import SUBTOTAL_LABELS, subtotal_label

# Lines per bucket: the most rows any single window task holds.
DEFAULT_BUCKET_LINES = 1 << 16

FILE = "report_file"
ORDER = "line_id"
_BUCKET = "_bucket"


def _bucket_of(order_col: str, bucket_lines: int) -> Column:
    if bucket_lines < 1:
        raise ValueError("bucket_lines must be positive")
    return F.expr(f"`{order_col}` div {int(bucket_lines)}")


def year_marker(cell: Column | str) -> Column:
    """The trimmed year cell when it starts a block (not NULL, not blank), else NULL."""
    t = trim_spaces(cell)
    return F.when(t.isNotNull() & (t != ""), t)


def year_from_marker(marker: Column | str) -> Column:
    """Leading run of digits of a marker as INT ('2024-25' -> 2024, 'FY2019' -> NULL)."""
    m = F.col(marker) if isinstance(marker, str) else marker
    return F.regexp_extract(m, r"^([0-9]+)", 1).try_cast("int")


def document_structure(
    lines: DataFrame,
    marker_col: str = "year",
    file_col: str = FILE,
    order_col: str = ORDER,
    bucket_lines: int = DEFAULT_BUCKET_LINES,
) -> DataFrame:
    """Add per-file ``line_no`` (1..n), ``block_id`` (markers seen so far) and
    ``block_marker`` (the trimmed marker of the line's block, NULL before the first).

    The result keeps a helper column ``_bucket`` for ``backfill_segment``; use
    ``drop_helpers`` to remove it.
    """
    df = lines.withColumn(_BUCKET, _bucket_of(order_col, bucket_lines)).withColumn(
        "_marker", year_marker(marker_col)
    )
    w = Window.partitionBy(file_col, _BUCKET).orderBy(order_col)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumns(
        {
            "_local_no": F.row_number().over(w),
            "_local_blocks": F.count("_marker").over(run),
            "_local_marker": F.last("_marker", ignorenulls=True).over(run),
        }
    )
    # Text in an aggregate forces a sort of its input. So lines are first counted by marker,
    # and only a bucket's few different markers are sorted.
    markers = df.groupBy(file_col, _BUCKET, "_marker").agg(F.count(F.lit(1)).alias("_lines"), F.max(order_col).alias("_last"))
    marked = F.col("_marker").isNotNull()
    summary = markers.groupBy(file_col, _BUCKET).agg(
        F.sum("_lines").alias("_n"),
        F.sum(F.when(marked, F.col("_lines"))).alias("_markers"),
        F.max_by("_marker", F.when(marked, F.col("_last"))).alias("_last_marker"),
    )
    before = Window.partitionBy(file_col).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        file_col,
        _BUCKET,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_prev_rows"),
        F.coalesce(F.sum("_markers").over(before), F.lit(0)).alias("_prev_blocks"),
        F.last("_last_marker", ignorenulls=True).over(before).alias("_prev_marker"),
    )
    out = df.join(carry, [file_col, _BUCKET], "left")
    return out.select(
        *[F.col(c) for c in lines.columns],
        F.col(_BUCKET),
        (F.col("_prev_rows") + F.col("_local_no")).cast("bigint").alias("line_no"),
        (F.col("_prev_blocks") + F.col("_local_blocks")).cast("bigint").alias("block_id"),
        F.coalesce(F.col("_local_marker"), F.col("_prev_marker")).alias("block_marker"),
    )


def file_states(structured: DataFrame, file_col: str = FILE) -> DataFrame:
    """How far each file has come: (file, line_no, block_id, block_marker) of its last line."""
    last = F.max_by(F.struct("line_no", "block_id", "block_marker"), F.col("line_no"))
    return structured.groupBy(file_col).agg(last.alias("last")).select(file_col, "last.*")


def continue_files(structured: DataFrame, states: DataFrame, file_col: str = FILE) -> DataFrame:
    """Number lines on from where their files stopped earlier, as ``file_states`` gave it.

    A block that has begun earlier goes on until the next marker.
    """
    earlier = states.select(F.col(file_col).alias("_file"), *[F.col(c).alias(f"_{c}") for c in ("line_no", "block_id", "block_marker")])
    out = structured.join(earlier, F.col(file_col) == F.col("_file"), "left")
    return out.withColumns(
        {
            "line_no": F.col("line_no") + F.coalesce("_line_no", F.lit(0)),
            "block_id": F.col("block_id") + F.coalesce("_block_id", F.lit(0)),
            "block_marker": F.coalesce("block_marker", "_block_marker"),
        }
    ).select(*structured.columns)


def running_counts(
    structured: DataFrame, events: dict[str, Column], file_col: str = FILE, order_col: str = ORDER
) -> DataFrame:
    """Add, for every name in ``events``, how many lines above this one in its file meet the condition.

    ``structured`` must come from ``document_structure``. Counts are carried over
    buckets like block numbers, so no task holds a whole file.
    """
    df = structured.withColumns({f"_is_{name}": F.coalesce(cond, F.lit(False)).cast("long") for name, cond in events.items()})
    above = Window.partitionBy(file_col, _BUCKET).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(file_col).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(file_col, _BUCKET).agg(*[F.sum(f"_is_{name}").alias(f"_all_{name}") for name in events])
    carry = totals.select(file_col, _BUCKET, *[F.coalesce(F.sum(f"_all_{name}").over(before), F.lit(0)).alias(f"_before_{name}") for name in events])
    counted = df.withColumns({name: F.coalesce(F.sum(f"_is_{name}").over(above), F.lit(0)) for name in events})
    out = counted.join(carry, [file_col, _BUCKET], "left")
    return out.select(*structured.columns, *[(F.col(name) + F.col(f"_before_{name}")).alias(name) for name in events])


def backfill_labels(
    structured: DataFrame,
    label: Column,
    marker_col: str = "year",
    file_col: str = FILE,
    order_col: str = ORDER,
    out_col: str = "backfill_label",
) -> DataFrame:
    """Give each line the first non-NULL ``label`` at or after it in its file and block.

    ``structured`` must come from ``document_structure`` (it needs ``_bucket``), with
    the same ``marker_col``. Lines with no later label in their block get NULL.
    """
    return _next_labels(structured.withColumns(_label_events(label, marker_col)), file_col, order_col, out_col)


def _label_events(label: Column, marker_col: str) -> dict[str, Column]:
    """The line's own label, and what it tells the lines above it: a label, or that
    their block has ended (a struct with NULL). Most lines tell nothing (NULL)."""
    starts = year_marker(marker_col).isNotNull()
    event = F.when(starts | label.isNotNull(), F.struct(F.when(~starts, label).alias("label")))
    return {"_label": label, "_event": event}


def _next_labels(df: DataFrame, file_col: str, order_col: str, out_col: str) -> DataFrame:
    """``out_col`` from the columns ``_label`` and ``_event``, which are dropped."""
    below = Window.partitionBy(file_col, _BUCKET).orderBy(F.col(order_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    # A bucket's last lines hear from the nearest later bucket that has anything to tell.
    # Text in an aggregate forces a sort of its input, here only of the few lines that matter.
    events = df.where(F.col("_event").isNotNull()).groupBy(file_col, _BUCKET).agg(F.min_by("_event", order_col).alias("_first"))
    later = Window.partitionBy(file_col).orderBy(F.col(_BUCKET).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = df.select(file_col, _BUCKET).distinct().join(events, [file_col, _BUCKET], "left")
    carry = carry.select(file_col, _BUCKET, F.last("_first", ignorenulls=True).over(later).alias("_later"))
    out = df.withColumn("_next", F.last("_event", ignorenulls=True).over(below)).join(carry, [file_col, _BUCKET], "left")
    found = F.coalesce(F.col("_label"), F.coalesce("_next", "_later").getField("label"))
    kept = [c for c in df.columns if c not in ("_label", "_event", out_col)]
    return out.select(*kept, found.alias(out_col))


def drop_helpers(df: DataFrame) -> DataFrame:
    """Remove helper columns added by the operators in this module."""
    return df.drop(_BUCKET)


def index_rows(lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Number each file's lines 1..n in ``line_id`` order.

    Columns: line_id, report_file, line_no.
    """
    s = document_structure(lines.select(ORDER, FILE, "year"), bucket_lines=bucket_lines)
    return s.select(ORDER, FILE, "line_no")


def block_ids(lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Running count of year markers along each file (0 before the first).

    Columns: line_id, report_file, block_id.
    """
    s = document_structure(lines.select(ORDER, FILE, "year"), bucket_lines=bucket_lines)
    return s.select(ORDER, FILE, "block_id")


def fill_year(lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Copy each block's year down the block; NULL before a file's first marker
    and for markers without leading digits.

    Columns: line_id, report_file, year.
    """
    s = document_structure(lines.select(ORDER, FILE, "year"), bucket_lines=bucket_lines)
    return s.select(ORDER, FILE, year_from_marker("block_marker").alias("year"))


def backfill_segment(lines: DataFrame, labels=None, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Label each line with the segment of the next subtotal line in its file and block.

    Columns: line_id, bank_type (NULL when no subtotal follows in the block).
    """
    labels = SUBTOTAL_LABELS if labels is None else labels
    # Only what the labels need is shuffled and sorted, not the names.
    events = _label_events(subtotal_label(name_key("banks"), labels), "year")
    cells = lines.select(ORDER, FILE, _bucket_of(ORDER, bucket_lines).alias(_BUCKET), *[c.alias(name) for name, c in events.items()])
    return _next_labels(cells, FILE, ORDER, "bank_type").select(ORDER, "bank_type")
