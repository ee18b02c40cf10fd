"""Flags from the log of ratio changes, and panels merged year by year, against whole recomputation."""

import random
from functools import reduce

from pyspark.sql import DataFrame

from npaflow.operators.cleaning import latest_filings, merge_filings
from npaflow.operators.delta_log import anomalies_from_log, delta_entries, delta_moments, delta_sums
from npaflow.operators.metrics import zscore_anomalies
from npaflow.schema import PANEL_SCHEMA
from npaflow.session import materialize
from npaflow.sources.panel import merge_into_panel
from npaflow.sources.versioned import VersionedTable
from tests.compare import assert_same_rows


def flags_after_each_load(spark, loads):
    """(flags from the log, flags from the whole panel) after every load."""
    panel = log = sums = None
    for rows in loads:
        new = spark.createDataFrame(rows, PANEL_SCHEMA)
        before, panel = (new.limit(0), new) if panel is None else (panel, panel.union(new))
        entries = materialize(delta_entries(before, panel), "entries")
        log = entries if log is None else log.union(entries)
        sums = delta_sums(entries) if sums is None else sums.union(delta_sums(entries))
        yield anomalies_from_log(log, delta_moments(sums)).collect(), zscore_anomalies(panel).collect()


def test_flags_equal_those_of_the_whole_panel_after_each_load(spark):
    rng = random.Random(8)
    # Years arrive in any order, so that rows also come between older ones.
    rows = [(rng.choice([None, *range(2010, 2020)]), "FOREIGN BANKS", f"Bank {rng.randrange(12)}", 1.0, 2.0, rng.choice([None, *[1.0, 1.1, 2.0] * 5, 30.0])) for _ in range(150)]
    rows += rows[:20]
    counts = []
    for found, expected in flags_after_each_load(spark, [rows[:90], rows[90:100], rows[100:]]):
        assert_same_rows(found, expected, "flags")
        counts.append(len(found))
    assert all(counts)


def test_equal_changes_raise_no_flag(spark):
    rows = [(2010 + k, "FOREIGN BANKS", f"Bank {b}", 1.0, 2.0, 0.1 * b) for b in range(30) for k in (0, 2)]
    # All changes are 0 until a row comes between the two of Bank 3; the last load is empty.
    loads = [rows, [(2011, "FOREIGN BANKS", "Bank 3", 1.0, 2.0, 50.3)], []]
    (first, _), (second, whole), (third, same) = flags_after_each_load(spark, loads)
    assert first == [] and len(second) == 1
    assert_same_rows(second, whole, "flags")
    assert_same_rows(third, same, "flags")


def test_flags_read_only_changes_above_the_threshold(spark):
    rows = [(2010 + k % 2, "FOREIGN BANKS", f"Bank {k // 2}", 1.0, 2.0, float(k * k % 17)) for k in range(200)]
    panel = spark.createDataFrame(rows, PANEL_SCHEMA)
    entries = materialize(delta_entries(panel.limit(0), panel), "entries")
    plan = anomalies_from_log(entries, delta_moments(delta_sums(entries)))._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(delta," in plan


def test_a_merge_leaves_the_other_years_alone(spark, scratch):
    loads = [
        "(1, 2010, 'a', 1, 1), (2, 2011, 'a', 2, 1), (3, NULL, 'a', 3, 1)",
        "(4, 2011, 'a', 4, 2), (5, 2012, 'b', 5, 2), (6, 2011, 'b', 6, 2)",
        "(7, NULL, 'a', 7, 0)",
    ]
    whole, paths = None, []
    for values in loads:
        rows = spark.sql(
            "SELECT id AS line_id, 'f' AS report_file, year, 'FOREIGN BANKS' AS bank_type, banks, CAST(npas AS double) AS gross_npas, "
            f"2D AS gross_advances, 3D AS npa_ratio, timestamp_seconds(day * 86400) AS loaded_at FROM VALUES {values} AS t(id, year, banks, npas, day)"
        )
        whole = rows if whole is None else whole.union(rows)
        assert_same_rows(merge_into_panel(rows, f"{scratch}/panel").collect(), latest_filings(whole).collect(), "panel")
        paths.append(VersionedTable(spark, f"{scratch}/panel").latest_paths())
    changed = [{s for s in new if new[s] != old.get(s)} for old, new in zip(paths, paths[1:])]
    assert changed == [{"year-2011", "year-2012"}, {"year-none"}]


def test_a_merge_compares_only_bank_years_that_are_filed_again(spark, scratch, monkeypatch):
    compared = []

    def merge(stored, updates):
        compared.append((stored.count(), updates.count()))
        return merge_filings(stored, updates)

    monkeypatch.setattr("npaflow.sources.panel.merge_filings", merge)
    rows = [
        spark.range(n).selectExpr("id AS line_id", "IF(id = 7, NULL, 2010) AS year", f"concat('{name}', IF(id = 7, 7, id % 50)) AS banks", f"timestamp_seconds({day}) AS loaded_at")
        for n, name, day in ((40, "a", 1), (30, "b", 2), (3, "a", 3))
    ]
    for k, load in enumerate(rows, 1):
        found = merge_into_panel(load, f"{scratch}/panel").collect()
        assert_same_rows(found, latest_filings(reduce(DataFrame.union, rows[:k])).select(*load.columns).collect(), "panel")
    assert compared == [(0, 0), (3, 3)]
