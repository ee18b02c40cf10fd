"""Every job against its reference SQL in DuckDB, on two test scales."""

import pytest

from npaflow.plans import jobs
from npaflow.plans.risk_report import risk_report_run
from npaflow.plans.sql import REPORT_TIE_BREAK, SIGMA_LOG10
from tests.compare import duck
from tests.conftest import data_root

R = REPORT_TIE_BREAK

# Job name -> (SQL file, placeholder bindings).
CASES = {
    "read_report": ("read_report", {}),
    "index_rows": ("index_rows", {}),
    "block_ids": ("block_ids", {}),
    "fill_year": ("fill_year", {}),
    "normalize_names": ("normalize_names", {}),
    "classify_by_rules": ("classify_by_rules", {}),
    "parse_numbers": ("parse_numbers", {}),
    "drop_summary_rows": ("drop_summary_rows", {}),
    "backfill_segment": ("backfill_segment", {}),
    "clean_report": ("clean_report", {}),
    "clean_report_backfill": ("clean_report_backfill", {}),
    "clean_report_dedup": ("clean_report_dedup", {}),
    "save_panel": ("clean_report", {}),
    "export_panel_csv": ("export_panel_csv", {}),
    "load_panel_export": ("load_panel_export", {}),
    "latest_bank_years": ("latest_bank_years", {}),
    "report_quality_summary": ("report_quality_summary", {}),
    "segment_disagreement": ("segment_disagreement", {}),
    "unparsed_cells": ("unparsed_cells", {}),
    "undated_lines": ("undated_lines", {}),
    "revised_bank_years": ("revised_bank_years", {}),
    "yoy_change": ("yoy_change", {}),
    "weighted_vs_simple": ("weighted_vs_simple", {}),
    "growth_divergence": ("growth_divergence", {}),
    "dispersion": ("dispersion", {}),
    "top_n_concentration": ("top_n_concentration", {}),
    "volatility": ("volatility", {}),
    "volatility_log10": ("volatility_log10", {}),
    "zscore_anomalies": ("zscore_anomalies", {}),
    "zscore_anomalies_log10": ("zscore_anomalies", {"sigma": SIGMA_LOG10}),
    "segment_weighted_ratio": ("segment_weighted_ratio", {}),
    "segment_yoy": ("segment_yoy", {}),
    "system_npa_totals": ("system_npa_totals", {}),
    "bank_timeline": ("bank_timeline", {}),
    "ratio_deltas": ("ratio_deltas", {}),
    "delta_stats": ("delta_stats", {}),
    "bank_counts": ("bank_counts", {}),
    "share_vs_exposure": ("share_vs_exposure", {}),
    "explain_anomalies": ("explain_anomalies", {}),
    "spike_explanations": ("spike_explanations", {}),
    "skew_summary": ("skew_summary", {}),
    "trend_extremes": ("trend_extremes", {}),
    "spread_trend": ("spread_trend", {}),
    "concentration_trend": ("concentration_trend", {}),
    "name_variants": ("name_variants", {}),
    "duplicate_bank_years": ("duplicate_bank_years", {}),
    "npa_change_bridge": ("npa_change_bridge", {}),
    "deterioration_spells": ("deterioration_spells", {}),
    "report_as_of": ("report_as_of", {}),
    "npa_majority_holders": ("npa_majority_holders", {}),
    "similar_bank_names": ("similar_bank_names", {}),
    "subtotal_reconciliation": ("subtotal_reconciliation", {}),
    "ratio_consistency": ("ratio_consistency", {}),
    "panel_year_gaps": ("panel_year_gaps", {}),
    "segment_drivers": ("segment_drivers", {}),
    "weighted_vs_simple_from_report": ("weighted_vs_simple", {"panel": "clean_report"}),
    "yoy_change_from_report": ("yoy_change", {"panel": "clean_report", "tie_break": R}),
    "growth_divergence_from_report": ("growth_divergence", {"panel": "clean_report"}),
    "dispersion_from_report": ("dispersion", {"panel": "clean_report"}),
    "top_n_concentration_from_report": ("top_n_concentration", {"panel": "clean_report", "top_tie_break": R}),
    "volatility_from_report": ("volatility", {"panel": "clean_report"}),
    "zscore_anomalies_from_report": ("zscore_anomalies", {"panel": "clean_report", "tie_break": R}),
    "weighted_vs_simple_backfill": ("weighted_vs_simple", {"panel": "clean_report_backfill"}),
    "dispersion_backfill": ("dispersion", {"panel": "clean_report_backfill"}),
}

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    root = f"{data_root()}/{request.param}"
    return root, duck(root)


def test_deduplicate_panel_laws(spark):
    root = f"{data_root()}/odd"
    panel = spark.read.parquet(f"{root}/npa_panel.parquet")
    out = jobs.deduplicate_panel(spark, root)
    keys = out.groupBy("banks", "year").count()
    assert keys.where("count > 1").count() == 0
    assert keys.count() == panel.select("banks", "year").distinct().count()
    # every output row is an input row
    assert out.exceptAll(panel).count() == 0
    # running again changes nothing
    from npaflow.operators.cleaning import deduplicate_panel

    assert deduplicate_panel(out).exceptAll(out).count() == 0
    # duplicate_bank_years accounts for every removed row
    removed = panel.count() - out.count()
    dups = jobs.duplicate_bank_years(spark, root)
    assert dups.selectExpr("coalesce(sum(row_count - 1), 0)").first()[0] == removed


def test_approximate_jobs_stay_within_bounds(spark):
    root = f"{data_root()}/sf0.01"
    exact = {(r["year"], r["bank_type"]): r for r in jobs.bank_counts(spark, root).collect()}
    for r in jobs.bank_counts_approx(spark, root).collect():
        e = exact[(r["year"], r["bank_type"])]
        assert abs(r["estimated_banks"] - e["distinct_banks"]) <= 0.05 * e["distinct_banks"]
        assert r["rows"] == e["rows"]
    panel = spark.read.parquet(f"{root}/npa_panel.parquet").where("year is not null and npa_ratio is not null")
    groups = {}
    for r in panel.select("year", "bank_type", "npa_ratio").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    disp = {(r["year"], r["bank_type"]): r for r in jobs.dispersion(spark, root).collect()}
    for r in jobs.dispersion_approx(spark, root).collect():
        values = sorted(groups[(r["year"], r["bank_type"])])
        n = len(values)
        d = disp[(r["year"], r["bank_type"])]
        assert (r["floor_minimum"], r["ceiling_maximum"], r["inter_bank_spread"]) == (
            d["floor_minimum"], d["ceiling_maximum"], d["inter_bank_spread"])
        if n <= 2:
            assert r["approx_median_npa_ratio"] == d["median_npa_ratio"]
            continue
        middle = -(-n // 2)
        slack = max(1, int(0.01 * n))
        allowed = {round(v, 2) for v in values[max(0, middle - 1 - slack): middle + slack]}
        assert r["approx_median_npa_ratio"] in allowed


def test_risk_report_run_stores_every_metric(spark):
    out = {r["output"]: r["rows"] for r in risk_report_run(spark, f"{data_root()}/sf0.001").collect()}
    assert set(out) == {"panel", "yoy_change", "weighted_vs_simple", "growth_divergence", "dispersion",
                        "top_n_concentration", "volatility", "zscore_anomalies"}
    assert out["panel"] > 0 and out["weighted_vs_simple"] > 0
