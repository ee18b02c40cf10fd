"""Streaming jobs over report files and panel rows landing in a folder.

Each ``*_stream`` function starts a query and returns the ``StreamingQuery``;
results are ``VersionedTable`` folders under ``target``. By default the query
processes what is available and stops (``available_now=True``); pass False to
keep it running with a processing-time trigger.

Exactly once: a micro-batch writes its output under a slot named after its
batch id and commits it; if the batch is re-run after a failure, its new
commit replaces the earlier attempt. Tables that are replaced as a whole
(totals, merged panels, flags) are recomputed from committed inputs, so a
re-run gives the same result.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from npaflow.functions.rounding import round_half_away as rnd
from npaflow.operators.cleaning import annotate_report, bank_lines, clean_report, latest_filings
from npaflow.operators.delta_log import anomalies_from_log, delta_entries, delta_moments, delta_sums
from npaflow.operators.metrics import summarize_moments
from npaflow.operators.ordered import file_states
from npaflow.schema import CLEAN_COLUMNS, PANEL_SCHEMA, REPORT_SCHEMA
from npaflow.session import materialize
from npaflow.sources.panel import merge_into_panel
from npaflow.sources.versioned import VersionedTable


def _slot(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def report_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1, fmt: str = "parquet") -> DataFrame:
    """Report lines arriving as files in ``landing`` (all-text ``REPORT_SCHEMA``), oldest first.

    Where a report is spread over several files, ``max_files_per_trigger`` must let them in together.
    """
    return (
        spark.readStream.schema(REPORT_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .format(fmt)
        .load(landing)
    )


def panel_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1, fmt: str = "parquet") -> DataFrame:
    """Panel rows arriving as files in ``landing`` (``PANEL_SCHEMA``)."""
    return (
        spark.readStream.schema(PANEL_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .format(fmt)
        .load(landing)
    )


def _start(stream: DataFrame, process, checkpoint: str, available_now: bool, interval: str, name: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def clean_report_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Clean every arriving report file and append its bank lines to the panel at ``target``.

    Late revision files are appended as new rows. Read the panel with
    ``VersionedTable(spark, target).read()``.
    """
    table = VersionedTable(spark, target)

    def process(batch: DataFrame, batch_id: int) -> None:
        table.write(clean_report(batch).select(*CLEAN_COLUMNS), slot=_slot(batch_id))

    return _start(report_stream(spark, landing, max_files_per_trigger), process, checkpoint, available_now, interval, None)


# What the panel and the files' states are made from.
_PIECE_COLUMNS = (
    "line_id", "report_file", "line_no", "block_id", "block_marker", "is_bank_line", "filled_year", "bank_type", "display_name",
    "gross_npas_value", "gross_advances_value", "npa_ratio_value",
)


def partial_reports_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Clean report files that arrive in pieces, appending their bank lines to the panel.

    A file's pieces must arrive in document order; those of different files may mix. Where
    each file has come to (its last line number, block and year marker) is committed
    together with the panel rows of the same batch, so a batch that is run again after a
    failure starts from the same place. Read the panel with ``read_partial_reports``.
    """
    tables = VersionedTable(spark, target)

    def process(batch: DataFrame, batch_id: int) -> None:
        slot = _slot(batch_id)
        before = [s for s in tables.latest_paths() if s.startswith("files/") and s < f"files/{slot}"]
        # Line numbers only grow, so a file's latest state has the greatest one.
        earlier = file_states(tables.read(before)) if before else None
        # Text cells are left out: what they say is in the parsed columns.
        lines = materialize(annotate_report(batch, earlier=earlier).select(*_PIECE_COLUMNS), "annotated-pieces")
        panel = bank_lines(lines, keep=("line_no", "block_id"))
        tables.commit(
            {f"panel/{slot}": tables.stage(panel, f"panel/{slot}"), f"files/{slot}": tables.stage(file_states(lines), f"files/{slot}")}
        )

    return _start(report_stream(spark, landing, max_files_per_trigger), process, checkpoint, available_now, interval, None)


def read_partial_reports(spark: SparkSession, target: str) -> DataFrame:
    """All bank lines that ``partial_reports_stream`` has committed: ``clean_report``'s columns, line_no, block_id."""
    tables = VersionedTable(spark, target)
    return tables.read([s for s in tables.latest_paths() if s.startswith("panel/")])


def _partial_totals(clean: DataFrame) -> DataFrame:
    return (
        clean.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.sum("gross_npas").alias("system_gross_npas"),
            F.sum("gross_advances").alias("system_gross_advances"),
            F.count(F.lit(1)).alias("rows"),
            F.count("gross_npas").alias("npa_rows"),
        )
    )


def system_totals_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Yearly system NPA and advance totals over all report files received.

    Each batch stores its partial sums per year (``<target>/partials``); the
    totals table (``<target>/totals``) is the sum of all committed partials.
    Revision files add to the totals.
    """
    partials = VersionedTable(spark, posixpath.join(target, "partials"))
    totals = VersionedTable(spark, posixpath.join(target, "totals"))

    def process(batch: DataFrame, batch_id: int) -> None:
        partials.write(_partial_totals(clean_report(batch)), slot=_slot(batch_id))
        combined = partials.read().groupBy("year").agg(
            F.sum("system_gross_npas").alias("system_gross_npas"),
            F.sum("system_gross_advances").alias("system_gross_advances"),
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum("npa_rows").cast("bigint").alias("npa_rows"),
        )
        totals.write(combined)

    return _start(report_stream(spark, landing, max_files_per_trigger), process, checkpoint, available_now, interval, None)


def latest_bank_years_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Upsert each arriving file into the bank-year panel at ``target``.

    Per (banks, year) the row with the latest ``loaded_at``, then the greatest
    ``line_id``, wins. The rule is a maximum, so the order of files and a
    re-run batch do not change the result. Only the years that a file
    reports on are written anew.
    """
    columns = [*CLEAN_COLUMNS, "loaded_at"]

    def process(batch: DataFrame, batch_id: int) -> None:
        merge_into_panel(latest_filings(clean_report(batch, keep=("loaded_at",)).select(*columns)), target)

    return _start(report_stream(spark, landing, max_files_per_trigger), process, checkpoint, available_now, interval, None)


def segment_ratio_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Running segment-year sums of complete panel rows, with the weighted ratio.

    The sums live in Spark's state store under ``checkpoint``; late rows for
    any year update their group. After each batch the whole result replaces
    the table at ``target``.
    """
    table = VersionedTable(spark, target)
    rows = panel_stream(spark, landing, max_files_per_trigger)
    complete = rows.where(F.col("year").isNotNull() & F.col("gross_npas").isNotNull() & F.col("gross_advances").isNotNull())
    sums = complete.groupBy("year", "bank_type").agg(
        F.count(F.lit(1)).alias("bank_rows"),
        F.sum("gross_npas").alias("total_gross_npas"),
        F.sum("gross_advances").alias("total_gross_advances"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        ratio = rnd(F.try_divide(F.col("total_gross_npas"), F.col("total_gross_advances")) * 100)
        table.write(batch.withColumn("weighted_npa_ratio", ratio))

    writer = sums.writeStream.outputMode("complete").foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def anomaly_rescore_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    interval: str = "1 minute",
    threshold: float = 1.96,
) -> StreamingQuery:
    """Rescore all year-over-year jumps whenever panel rows arrive.

    New rows change the deltas of the banks they belong to and the global
    mean and variance, so the flag table (``<target>/flags``) is replaced
    after every batch. Nothing else is rewritten:

    * the batch is appended to the panel history (``<target>/history``);
    * deltas are compared only for the banks the batch touches, from their whole history
      before and after it, and what changed is appended to ``<target>/deltas``
      (see ``npaflow.operators.delta_log``), with its sums in ``<target>/sums``;
    * the statistics (``<target>/stats``) come from the sums, and the flags from
      the files that hold the largest deltas.

    Re-running a batch after a failure compares the same banks' same histories, and
    replaces the batch's earlier entries.
    """
    history, deltas, sums, stats, flags = (VersionedTable(spark, posixpath.join(target, n)) for n in ("history", "deltas", "sums", "stats", "flags"))

    def process(batch: DataFrame, batch_id: int) -> None:
        slot = _slot(batch_id)
        history.write(batch, slot=slot)
        new = history.read([slot])
        before = [s for s in history.latest_paths() if s < slot]
        earlier = history.read(before) if before else new.limit(0)
        # NULL names form one bank, as they do in the deltas.
        touched = new.select(F.col("banks").alias("_touched")).distinct()
        earlier = materialize(earlier.join(touched, F.col("banks").eqNullSafe(F.col("_touched")), "left_semi"), "touched-histories")
        deltas.write(delta_entries(earlier, earlier.unionByName(new)), slot=slot)
        sums.write(delta_sums(deltas.read([slot])), slot=slot)
        moments = materialize(delta_moments(sums.read()), "delta-moments")
        stats.write(summarize_moments(moments))
        flags.write(anomalies_from_log(deltas.read(), moments, threshold))

    return _start(panel_stream(spark, landing, max_files_per_trigger), process, checkpoint, available_now, interval, None)
