"""Incremental jobs with Structured Streaming.

Report files and panel rows arrive as files in a landing folder. Every job
keeps its progress in a checkpoint folder and writes its tables as
``VersionedTable`` versions, so a restart never loses a file or counts one
twice:

* ``clean_report_stream``   - append each file's cleaned bank lines;
* ``partial_reports_stream`` - the same for files that arrive piece by piece;
* ``system_totals_stream``  - yearly system totals, from per-batch partial sums;
* ``latest_bank_years_stream`` - upsert bank-years, the latest filing winning;
* ``segment_ratio_stream``  - running segment-year sums in the state store;
* ``anomaly_rescore_stream`` - keep the panel history and replace the flag
  table after each batch, since new rows move the global statistics.

Cleaning needs order within a file, which a streaming plan cannot express,
so the report jobs clean each micro-batch with ``foreachBatch``. A file
source never splits a file across micro-batches, so every report file is
cleaned whole.
"""

from npaflow.streaming.jobs import (
    anomaly_rescore_stream,
    clean_report_stream,
    latest_bank_years_stream,
    panel_stream,
    partial_reports_stream,
    read_partial_reports,
    report_stream,
    segment_ratio_stream,
    system_totals_stream,
)

__all__ = [
    "anomaly_rescore_stream",
    "clean_report_stream",
    "latest_bank_years_stream",
    "panel_stream",
    "partial_reports_stream",
    "read_partial_reports",
    "report_stream",
    "segment_ratio_stream",
    "system_totals_stream",
]
