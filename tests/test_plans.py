"""Plan shape: no Python in the hot path, no single-task windows over raw rows,
filters and column pruning reaching the scan."""

import pytest

from npaflow.operators import cleaning
from npaflow.plans import jobs
from tests.conftest import data_root

JOBS = [
    "clean_report_backfill", "yoy_change", "weighted_vs_simple", "growth_divergence", "dispersion",
    "top_n_concentration", "volatility", "zscore_anomalies", "ratio_deltas", "report_quality_summary",
    "segment_disagreement", "panel_year_gaps", "concentration_trend",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_single_partition_window(spark, name):
    df = getattr(jobs, name)(spark, f"{data_root()}/sf0.001")
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # A window with no partition keys would run in a single task.
    assert "Window [" not in plan or "SinglePartition" not in plan.split("Window [", 1)[1].split("\n", 3)[0]


def test_scan_reads_only_needed_columns(spark):
    df = jobs.weighted_vs_simple(spark, f"{data_root()}/sf0.001")
    plan = _plan(df)
    assert "ReadSchema: struct<year:int,bank_type:string,gross_npas:double,gross_advances:double,npa_ratio:double>" in plan
    assert "banks" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(year), IsNotNull(gross_npas), IsNotNull(gross_advances)]" in plan


def test_top_n_limits_before_the_shuffle(spark):
    df = jobs.top_n_concentration(spark, f"{data_root()}/sf0.001")
    assert "WindowGroupLimit" in _plan(df)


def test_growth_shuffles_the_panel_once(spark):
    assert _plan(jobs.growth_divergence(spark, f"{data_root()}/sf0.001")).count("Exchange hashpartitioning") == 1


def test_buckets_are_summed_up_without_sorting_lines(spark):
    def first_aggregates(node):
        below = [a for i in range(node.children().size()) for a in first_aggregates(node.children().apply(i))]
        return below or [node.nodeName()] * node.nodeName().endswith("Aggregate")

    df = jobs.fill_year(spark, f"{data_root()}/sf0.001")
    assert first_aggregates(df._jdf.queryExecution().sparkPlan()) == ["HashAggregate"]


def _window_inputs(df) -> list[str]:
    """The columns that each window of the plan sorts."""
    def windows(node):
        below = [node.children().apply(i) for i in range(node.children().size())]
        own = [below[0].output().toString()] if node.nodeName() == "Window" else []
        return own + [w for child in below for w in windows(child)]

    return windows(df._jdf.queryExecution().optimizedPlan())


def test_next_subtotals_are_found_without_sorting_names(spark):
    found = _window_inputs(jobs.backfill_segment(spark, f"{data_root()}/sf0.001"))
    assert found and not any("banks#" in columns for columns in found)


def test_years_are_filled_without_sorting_the_text_of_numbers(spark):
    found = _window_inputs(cleaning.clean_report(jobs.read_report(spark, f"{data_root()}/sf0.001")))
    assert any("gross_npas_value#" in columns for columns in found)
    assert not any(f"{cell}#" in columns for columns in found for cell in cleaning.NUMBER_CELLS)
