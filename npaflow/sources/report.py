"""Reading raw reports with every cell kept as text.

Two layouts are supported:

* a table of report lines that already carries ``line_id`` (document order),
  ``report_file`` and ``loaded_at`` - read with the explicit all-text schema;
* the report CSV files themselves.

A quoted CSV cell may hold line breaks, so a line of a file is not always a record,
and whether a line starts inside quotes depends on every quote before it. Spark reads
large files in splits, each by its own task. So the quotes are counted along each
split for both cases, and one row per split tells which of them holds: a split starts
inside quotes if the splits before it have an odd number of them (a doubled quote
counts twice and changes nothing). The same summary carries the record numbers on.
No task ever reads a whole file, and only the lines of records that do span several
lines are brought together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from npaflow.schema import REPORT_CELL_COLUMNS, REPORT_SCHEMA
from npaflow.session import materialize

# Cells exactly as written: quotes are doubled inside quoted cells, line breaks survive.
CSV_CELL_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE"}


def read_report(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Read report lines (``REPORT_SCHEMA``) with all cells as text, unchanged."""
    paths = [path] if isinstance(path, str) else list(path)
    if fmt == "csv":
        return read_report_csv(spark, paths).select(*[f.name for f in REPORT_SCHEMA.fields])
    df = spark.read.schema(REPORT_SCHEMA).format(fmt).load(paths)
    return df.select(*[f.name for f in REPORT_SCHEMA.fields])


def read_report_csv(spark: SparkSession, paths: str | list[str], columns: Sequence[str] = tuple(REPORT_CELL_COLUMNS)) -> DataFrame:
    """Read report CSV files as text and number their lines in document order.

    Every file starts with a header; ``columns`` names its cells in order. An empty
    cell is NULL. ``file_line`` numbers a file's records after the header 1, 2, 3...;
    ``line_id`` is unique across all files and increases along each file. ``report_file``
    is the file's path, ``loaded_at`` its modification time.

    Columns: ``REPORT_SCHEMA``'s, then file_line.
    """
    records = csv_records(spark, paths)
    cells = F.from_csv("record", ", ".join(f"`{c}` STRING" for c in columns), CSV_CELL_OPTIONS)
    body = records.where(F.col("record_no") > 1).withColumn("cells", cells)
    named = {c: F.nullif(F.col("cells").getField(c), F.lit("")) if c in columns else F.lit(None).cast("string") for c in REPORT_CELL_COLUMNS}
    return body.select(
        (F.col("file_offset") + F.col("record_no")).alias("line_id"),
        "report_file",
        *[cell.alias(c) for c, cell in named.items()],
        "loaded_at",
        (F.col("record_no") - 1).alias("file_line"),
    )


def csv_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The records of CSV files as text, numbered 1, 2, 3... along each file.

    Lines end in LF or CRLF; the end of a record's last line is taken off, line breaks
    inside quotes are kept. Empty lines outside quotes are skipped and not numbered. If a
    file's last quote is never closed, the rest of the file is one record.

    Columns: report_file, loaded_at, record_no, record, file_offset (records in all
    files named before this one).
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("report_file"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"),
    )
    in_split = Window.partitionBy("report_file", "split").orderBy("at")
    before = F.coalesce(F.sum("quotes").over(in_split.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    filled = ~F.col("line").isin("", "\r")
    so_far = in_split.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # ``odd``: an odd number of quotes precedes the line in its split. Records start on the
    # lines without it if the split starts outside quotes, else on those with it.
    lines = lines.withColumn("odd", before % 2 == 1).withColumns(
        {"records_if_outside": F.count_if(~F.col("odd") & filled).over(so_far), "records_if_inside": F.count_if(F.col("odd") & filled).over(so_far)}
    )
    lines = materialize(lines, "csv-lines")

    splits = lines.groupBy("report_file", "split").agg(
        F.sum("quotes").alias("quotes"), F.max("records_if_outside").alias("if_outside"), F.max("records_if_inside").alias("if_inside")
    )
    earlier = Window.partitionBy("report_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
    splits = splits.withColumn("records", F.when(F.col("inside"), F.col("if_inside")).otherwise(F.col("if_outside")))
    splits = splits.withColumn("records_before", F.coalesce(F.sum("records").over(earlier), F.lit(0)))
    files = file_offsets(splits.groupBy("report_file").agg(F.sum("records").alias("_file_n")))
    files = files.select("report_file", F.col("_file_offset").alias("file_offset"))
    splits = materialize(splits.join(files, "report_file").select("report_file", "split", "inside", "records_before", "file_offset"), "csv-splits")

    found = F.when(F.col("inside"), F.col("records_if_inside")).otherwise(F.col("records_if_outside"))
    placed = lines.join(splits, ["report_file", "split"]).withColumns(
        {"record_no": F.col("records_before") + found, "starts": F.col("odd") == F.col("inside")}
    )
    key = ["report_file", "loaded_at", "record_no", "file_offset"]
    whole = F.col("starts") & (F.col("quotes") % 2 == 0)
    single = placed.where(whole & filled).select(*key, F.col("line").alias("record"))
    pieces = F.array_sort(F.collect_list(F.struct("split", "at", "line")))
    spanning = placed.where(~whole).groupBy(*key).agg(F.array_join(F.transform(pieces, lambda p: p["line"]), "\n").alias("record"))
    ended = F.when(F.endswith("record", F.lit("\r")), F.expr("left(record, length(record) - 1)")).otherwise(F.col("record"))
    return single.unionByName(spanning).withColumn("record", ended)


def file_offsets(files: DataFrame, ranges: int | None = None) -> DataFrame:
    """Add ``_file_offset``: the total ``_file_n`` of all files named before each file.

    A prefix sum in name order without one task over all files: files are
    range-partitioned by name into ``ranges`` parts (default: the shuffle
    partition count); each part sums its own files in order, and a table of
    one row per part gives the lines of all earlier parts. Range boundaries
    only decide which task does what, so the offsets are the same for any
    boundaries.
    """
    n = ranges or int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parted = files.repartitionByRange(n, "report_file").withColumn("_range", F.spark_partition_id())
    within = Window.partitionBy("_range").orderBy("report_file").rowsBetween(Window.unboundedPreceding, -1)
    parted = parted.withColumn("_within", F.coalesce(F.sum("_file_n").over(within), F.lit(0)))
    totals = parted.groupBy("_range").agg(F.sum("_file_n").alias("_range_n"))
    # One row per range: this window orders ranges, never files or lines.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_range_offset", F.coalesce(F.sum("_range_n").over(earlier), F.lit(0)))
    out = parted.join(totals.select("_range", "_range_offset"), "_range")
    return out.select(*files.columns, (F.col("_range_offset") + F.col("_within")).alias("_file_offset"))
