"""DataFrame -> DataFrame operators: ordered steps, cleaning, metrics, summaries, checks."""

from npaflow.operators.changes import deterioration_spells, npa_change_bridge, report_as_of
from npaflow.operators.cleaning import (
    annotate_report,
    classify_by_rules,
    clean_report,
    deduplicate_panel,
    drop_summary_rows,
    keep_first_filing,
    latest_filings,
    merge_filings,
    normalize_names,
    parse_numbers,
)
from npaflow.operators.metrics import (
    bank_counts,
    bank_counts_approx,
    bank_timeline,
    delta_stats,
    dispersion,
    dispersion_approx,
    exact_median,
    explain_anomalies,
    growth_divergence,
    npa_majority_holders,
    ratio_deltas,
    segment_weighted_ratio,
    segment_yoy,
    share_vs_exposure,
    spike_explanations,
    system_npa_totals,
    top_n_concentration,
    volatility,
    weighted_vs_simple,
    yoy_change,
    zscore_anomalies,
)
from npaflow.operators.ordered import backfill_segment, block_ids, document_structure, fill_year, index_rows
from npaflow.operators.quality import (
    duplicate_bank_years,
    name_variants,
    panel_year_gaps,
    ratio_consistency,
    report_quality_summary,
    revised_bank_years,
    segment_disagreement,
    similar_bank_names,
    subtotal_reconciliation,
    undated_lines,
    unparsed_cells,
)
from npaflow.operators.roles import PanelRoles
from npaflow.operators.sequence import previous_in_order
from npaflow.operators.summaries import concentration_trend, skew_summary, spread_trend, trend_extremes

__all__ = [
    "PanelRoles", "deterioration_spells", "npa_change_bridge", "report_as_of",
    "annotate_report", "backfill_segment", "bank_counts", "bank_counts_approx", "bank_timeline",
    "block_ids", "classify_by_rules", "clean_report", "concentration_trend", "deduplicate_panel",
    "delta_stats", "dispersion", "dispersion_approx", "document_structure", "drop_summary_rows",
    "duplicate_bank_years", "exact_median", "explain_anomalies", "fill_year", "growth_divergence",
    "index_rows", "keep_first_filing", "latest_filings", "merge_filings", "name_variants", "normalize_names",
    "npa_majority_holders", "similar_bank_names",
    "panel_year_gaps", "parse_numbers", "previous_in_order", "ratio_consistency", "ratio_deltas",
    "report_quality_summary", "revised_bank_years", "segment_disagreement", "segment_weighted_ratio",
    "segment_yoy", "share_vs_exposure", "skew_summary", "spike_explanations", "spread_trend",
    "subtotal_reconciliation", "system_npa_totals", "top_n_concentration", "trend_extremes", "undated_lines", "unparsed_cells",
    "volatility", "weighted_vs_simple", "yoy_change", "zscore_anomalies",
]
