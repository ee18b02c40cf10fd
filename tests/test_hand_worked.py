"""Results worked out by hand for rows invented for these tests."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from npaflow.functions import round_half_away
from npaflow.operators import merge_filings, ratio_consistency, yoy_change
from npaflow.operators.metrics import segment_drivers
from npaflow.plans import jobs
from npaflow.schema import PANEL_SCHEMA
from npaflow.sources import export_panel_csv, load_panel_export
from tests.conftest import data_root


@pytest.mark.parametrize(("value", "expected"), [(1.005, 1.01), (-1.005, -1.01), (2.675, 2.68), (1e30, 1e30), (-3e300, -3e300), (None, None)])
def test_rounding_keeps_values_of_any_size(spark, value, expected):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(round_half_away("x", 2)).first()[0] == expected


def test_a_gap_of_exactly_one_hundredth_is_consistent(spark):
    rows = [(2000 + i, "T", "b", float(i), 100.0, i + gap) for i in range(1, 60) for gap in (0.01, -0.01, 0.02, -0.02)]
    rows += [(2100, "T", "b", 1.0, 0.0, 5.0), (2101, "T", "b", None, 1.0, 5.0), (2102, "T", "b", 1.0, 1.0, None)]
    found = ratio_consistency(spark.createDataFrame(rows, PANEL_SCHEMA)).select("year", F.abs("difference")).collect()
    assert sorted(map(tuple, found)) == [(2000 + i, 0.02) for i in range(1, 60) for _ in range(2)]


def test_change_of_a_bank_and_its_segment(spark):
    rows = [
        (2019, "P", "a", 1.0, 100.0, 1.0),
        (2019, "P", "b", 5.0, 100.0, 5.0),
        (2020, "P", "a", None, 100.0, 9.0),  # no complete row: the segment-year does not exist
        (2021, "P", "a", 4.0, 100.0, 4.0),
        (None, "P", "a", 4.0, 100.0, 4.0),
    ]
    found = {(r[0], r[2]): tuple(r[3:]) for r in yoy_change(spark.createDataFrame(rows, PANEL_SCHEMA)).collect()}
    assert found == {(2019, "a"): (1.0, None, 3.0, None), (2019, "b"): (5.0, None, 3.0, None), (2021, "a"): (4.0, 3.0, 4.0, 1.0)}


def test_exported_names_may_hold_line_breaks(spark, scratch):
    df = spark.createDataFrame([(2021, "T", 'one\ntwo, "three"\r\n', 1.0, 2.0, None), (2022, "T", "x", None, None, 1e30)], PANEL_SCHEMA)
    assert sorted(export_panel_csv(df, os.path.join(scratch, "export")).collect()) == sorted(df.collect())


def test_cells_that_end_in_a_line_break_are_no_numbers(spark, scratch):
    cells = [(1, "2020\n", "1"), (2, "2020", "1\n"), (3, "2020", "1")]
    df = spark.createDataFrame(cells, "export_row bigint, year string, gross_npas string").selectExpr(
        "export_row", "'f' AS export_file", "year", "'FOREIGN BANKS' AS bank_type", "'b' AS banks", "gross_npas", "'1' AS gross_advances", "'1' AS npa_ratio"
    )
    assert [r.export_row for r in load_panel_export(df, os.path.join(scratch, "quarantine")).collect()] == [3]


def test_a_line_cleaned_again_replaces_its_earlier_result(spark):
    schema = "line_id bigint, year int, bank_type string, banks string, loaded_at timestamp"
    early, late = datetime(2024, 1, 1), datetime(2024, 5, 1)
    stored = spark.createDataFrame([(1, 2020, "PUBLIC", "a", early), (9, 2021, "PUBLIC", "a", late)], schema)
    updates = spark.createDataFrame([(1, 2020, "FOREIGN", "a", early), (2, 2021, "FOREIGN", "a", early)], schema)
    found = merge_filings(stored, updates).select("year", "bank_type", "line_id").collect()
    assert sorted(map(tuple, found)) == [(2020, "FOREIGN", 1), (2021, "PUBLIC", 9)]


def test_effect_of_each_bank_on_its_segment(spark):
    rows = [
        (2020, "P", "a", 10.0, 100.0, None),
        (2020, "P", "a", 10.0, 100.0, None),
        (2020, "P", "b", 4.0, 200.0, None),
        (2020, "P", "c", None, 200.0, None),
        (2020, "Q", "alone", 1.0, 10.0, None),
        (2021, "Q", "d", 1.0, 10.0, None),
        (2021, "Q", "e", 1.0, 0.0, None),
    ]
    found = {(r[0], r[2]): tuple(r[3:]) for r in segment_drivers(spark.createDataFrame(rows, PANEL_SCHEMA)).collect()}
    assert found == {
        (2020, "a"): (6.0, 2.0, 4.0),
        (2020, "b"): (6.0, 10.0, -4.0),
        (2020, "alone"): (10.0, None, None),
        (2021, "d"): (20.0, None, None),
        (2021, "e"): (20.0, 10.0, 10.0),
    }


def test_watchlist_gathers_the_findings_of_the_metric_jobs(spark):
    root = f"{data_root()}/sf0.001"
    found = {r.banks: r for r in jobs.bank_watchlist(spark, root).collect()}
    jumps = jobs.zscore_anomalies_from_report(spark, root).collect()
    top = jobs.top_n_concentration_from_report(spark, root).collect()
    growth = {r.banks: r.credit_risk_divergence_vector for r in jobs.growth_divergence_from_report(spark, root).collect()}
    spread = {r.banks: r.coefficient_of_variation for r in jobs.volatility_from_report(spark, root).collect()}
    assert set(found) == {r.banks for r in jumps + top} | {b for b, v in growth.items() if (v or 0) > 0}
    for bank, r in found.items():
        assert r.anomaly_count == sum(j.banks == bank for j in jumps)
        assert r.top_five_years == len({t.year for t in top if t.banks == bank})
        assert r.credit_risk_divergence_vector == growth.get(bank) and r.coefficient_of_variation == spread.get(bank)
