"""Streaming jobs: restart from the checkpoint, and equality with the batch jobs."""

import os

from npaflow.operators import cleaning, metrics
from npaflow.sources.versioned import VersionedTable
from npaflow.streaming import (
    anomaly_rescore_stream,
    clean_report_stream,
    latest_bank_years_stream,
    segment_ratio_stream,
    system_totals_stream,
)
from tests.compare import assert_same_rows
from tests.conftest import data_root


def _report_files(spark):
    lines = spark.read.parquet(f"{data_root()}/sf0.001/npa_report_lines.parquet")
    files = [r[0] for r in lines.select("report_file").distinct().orderBy("report_file").collect()]
    return lines, files


def _land(lines, files, folder, start):
    for i, f in enumerate(files):
        lines.where(lines.report_file == f).coalesce(1).write.parquet(os.path.join(folder, f"f{start + i:04d}"))


def test_report_streams_survive_restart(spark, scratch):
    lines, files = _report_files(spark)
    landing = os.path.join(scratch, "landing")
    half = len(files) // 2
    starts = {
        "clean": lambda: clean_report_stream(spark, landing + "/*", f"{scratch}/clean", f"{scratch}/ck1", 2),
        "totals": lambda: system_totals_stream(spark, landing + "/*", f"{scratch}/totals", f"{scratch}/ck2", 2),
        "latest": lambda: latest_bank_years_stream(spark, landing + "/*", f"{scratch}/latest", f"{scratch}/ck3", 2),
    }
    _land(lines, files[:half], landing, 0)
    for s in starts.values():
        s().awaitTermination()
    _land(lines, files[half:], landing, half)
    for s in starts.values():
        s().awaitTermination()
    # a third run with nothing new changes nothing
    for s in starts.values():
        s().awaitTermination()
    clean = cleaning.clean_report(lines)
    assert_same_rows(VersionedTable(spark, f"{scratch}/clean").read().collect(), clean.collect(), "clean")
    totals = metrics.system_npa_totals(clean)
    assert_same_rows(VersionedTable(spark, f"{scratch}/totals/totals").read().collect(), totals.collect(), "totals")
    latest = cleaning.latest_filings(cleaning.clean_report(lines, keep=("loaded_at",)))
    got = VersionedTable(spark, f"{scratch}/latest").read().select(*latest.columns)
    assert_same_rows(got.collect(), latest.collect(), "latest")


def test_panel_streams_match_batch(spark, scratch):
    panel = spark.read.parquet(f"{data_root()}/sf0.001/npa_panel.parquet")
    landing = os.path.join(scratch, "landing")
    parts = panel.randomSplit([1.0, 1.0, 1.0], seed=7)
    for i, p in enumerate(parts[:2]):
        p.coalesce(1).write.parquet(os.path.join(landing, f"p{i}"))
    segment_ratio_stream(spark, landing + "/*", f"{scratch}/ratio", f"{scratch}/ck1").awaitTermination()
    anomaly_rescore_stream(spark, landing + "/*", f"{scratch}/anom", f"{scratch}/ck2").awaitTermination()
    parts[2].coalesce(1).write.parquet(os.path.join(landing, "p2"))
    segment_ratio_stream(spark, landing + "/*", f"{scratch}/ratio", f"{scratch}/ck1").awaitTermination()
    anomaly_rescore_stream(spark, landing + "/*", f"{scratch}/anom", f"{scratch}/ck2").awaitTermination()
    want = metrics.segment_weighted_ratio(panel)
    got = VersionedTable(spark, f"{scratch}/ratio").read().select(*want.columns)
    assert_same_rows(got.collect(), want.collect(), "ratio")
    want = metrics.zscore_anomalies(panel)
    assert_same_rows(VersionedTable(spark, f"{scratch}/anom/flags").read().collect(), want.collect(), "flags")
