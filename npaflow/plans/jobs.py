"""Runnable jobs: each reads its tables from a data folder and returns a DataFrame.

Every function has the signature ``job(spark, root)``, where ``root`` is a data
folder laid out as described in ``npaflow.plans.tables``. Jobs that store
tables (the cleaned panel, exports, quarantine lists, merged panels) write
them under the shared folder and return what they stored, read back.

Jobs starting from the raw report clean it first, exactly as
``clean_report`` does, then apply the metric; within a bank, document order
(``line_id``) breaks ties between rows of the same year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from npaflow.operators import changes, cleaning, metrics, ordered, quality, summaries
from npaflow.plans.tables import EXPORT_CELLS, PANEL, REPORT_LINES, output_path, read_table
from npaflow.schema import CLEAN_COLUMNS, REPORT_TIE_BREAK
from npaflow.session import materialize
from npaflow.sources import panel as panel_io
from npaflow.sources.versioned import VersionedTable


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, REPORT_LINES)


def _panel(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PANEL)


def _clean(spark: SparkSession, root: str, segments: str = "rules", keep=()) -> DataFrame:
    return cleaning.clean_report(_lines(spark, root), segments=segments, keep=keep)


def _clean_shared(spark: SparkSession, root: str, segments: str = "rules") -> DataFrame:
    # For metrics whose plan reads the cleaned rows more than once.
    return materialize(_clean(spark, root, segments), "clean_report")


# ---------------------------------------------------------------- report steps


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """Every report line, cells as text, unchanged."""
    return _lines(spark, root)


def index_rows(spark: SparkSession, root: str) -> DataFrame:
    """Line numbers 1..n per report file in document order."""
    return ordered.index_rows(_lines(spark, root))


def block_ids(spark: SparkSession, root: str) -> DataFrame:
    """Running count of year markers along each report file."""
    return ordered.block_ids(_lines(spark, root))


def fill_year(spark: SparkSession, root: str) -> DataFrame:
    """Each line's year, copied down from its block's marker."""
    return ordered.fill_year(_lines(spark, root))


def normalize_names(spark: SparkSession, root: str) -> DataFrame:
    """Match key and display name of every line's name cell."""
    return cleaning.normalize_names(_lines(spark, root)).select("line_id", "name_key", "display_name")


def classify_by_rules(spark: SparkSession, root: str) -> DataFrame:
    """Segment of every line by the name rules."""
    named = cleaning.normalize_names(_lines(spark, root))
    return cleaning.classify_by_rules(named).select("line_id", "bank_type")


def parse_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Parsed NPAs, advances and ratio of every line."""
    parsed = cleaning.parse_numbers(_lines(spark, root))
    return parsed.select("line_id", "gross_npas", "gross_advances", "npa_ratio")


def drop_summary_rows(spark: SparkSession, root: str) -> DataFrame:
    """Bank lines only, with their raw name cell."""
    named = cleaning.normalize_names(_lines(spark, root))
    return cleaning.drop_summary_rows(named).select("line_id", "report_file", "banks")


def backfill_segment(spark: SparkSession, root: str) -> DataFrame:
    """Segment of every line from the next subtotal line in its block."""
    return ordered.backfill_segment(_lines(spark, root))


# ------------------------------------------------------------ cleaning jobs


def _store_clean(spark: SparkSession, root: str, clean: DataFrame, name: str) -> DataFrame:
    return panel_io.save_panel(clean.select(*CLEAN_COLUMNS), output_path(spark, root, name))


def clean_report(spark: SparkSession, root: str) -> DataFrame:
    """Clean the report (segments by name rules) and store the panel table."""
    return _store_clean(spark, root, _clean(spark, root), "panel_by_rules")


def clean_report_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Clean the report with segments from subtotal lines and store the panel table."""
    return _store_clean(spark, root, _clean(spark, root, "subtotals"), "panel_by_subtotals")


def clean_report_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Clean the report, keep the first line of each bank-year and store the panel."""
    dedup = cleaning.keep_first_filing(_clean(spark, root))
    return _store_clean(spark, root, dedup, "panel_first_filing")


def save_panel(spark: SparkSession, root: str) -> DataFrame:
    """Clean the report and replace the stored panel table, partitioned by year."""
    return _store_clean(spark, root, _clean(spark, root), "npa_panel")


def export_panel_csv(spark: SparkSession, root: str) -> DataFrame:
    """Clean the report and export the panel as headed CSV files, read back."""
    return panel_io.export_panel_csv(_clean(spark, root), output_path(spark, root, "panel_export_csv"))


def load_panel_export(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the panel export; invalid rows go to a quarantine table."""
    cells = read_table(spark, root, EXPORT_CELLS)
    return panel_io.load_panel_export(cells, output_path(spark, root, "panel_export_quarantine"))


def deduplicate_panel(spark: SparkSession, root: str) -> DataFrame:
    """The panel reduced to one row per bank and year."""
    return cleaning.deduplicate_panel(_panel(spark, root))


def latest_bank_years(spark: SparkSession, root: str) -> DataFrame:
    """Merge cleaned lines into the bank-year panel table: the latest filing wins."""
    updates = cleaning.latest_filings(_clean(spark, root, keep=("loaded_at",)))
    return panel_io.merge_into_panel(updates, output_path(spark, root, "bank_years"))


# ------------------------------------------------------------- panel metrics


def yoy_change(spark: SparkSession, root: str) -> DataFrame:
    return metrics.yoy_change(_panel(spark, root))


def weighted_vs_simple(spark: SparkSession, root: str) -> DataFrame:
    return metrics.weighted_vs_simple(_panel(spark, root))


def growth_divergence(spark: SparkSession, root: str) -> DataFrame:
    return metrics.growth_divergence(_panel(spark, root))


def dispersion(spark: SparkSession, root: str) -> DataFrame:
    return metrics.dispersion(_panel(spark, root))


def dispersion_approx(spark: SparkSession, root: str) -> DataFrame:
    return metrics.dispersion_approx(_panel(spark, root))


def top_n_concentration(spark: SparkSession, root: str) -> DataFrame:
    return metrics.top_n_concentration(_panel(spark, root))


def npa_majority_holders(spark: SparkSession, root: str) -> DataFrame:
    """Per year, the fewest largest NPA holders that together hold half of the system's NPAs."""
    return metrics.npa_majority_holders(_panel(spark, root))


def volatility(spark: SparkSession, root: str) -> DataFrame:
    return metrics.volatility(_panel(spark, root))


def volatility_log10(spark: SparkSession, root: str) -> DataFrame:
    return metrics.volatility(_panel(spark, root), sigma_mode="log10")


def zscore_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return metrics.zscore_anomalies(_panel(spark, root))


def zscore_anomalies_log10(spark: SparkSession, root: str) -> DataFrame:
    return metrics.zscore_anomalies(_panel(spark, root), sigma_mode="log10")


def segment_weighted_ratio(spark: SparkSession, root: str) -> DataFrame:
    return metrics.segment_weighted_ratio(_panel(spark, root))


def segment_yoy(spark: SparkSession, root: str) -> DataFrame:
    return metrics.segment_yoy(_panel(spark, root))


def system_npa_totals(spark: SparkSession, root: str) -> DataFrame:
    return metrics.system_npa_totals(_panel(spark, root))


def bank_timeline(spark: SparkSession, root: str) -> DataFrame:
    return metrics.bank_timeline(_panel(spark, root))


def ratio_deltas(spark: SparkSession, root: str) -> DataFrame:
    d = metrics.ratio_deltas(_panel(spark, root))
    return d.select("year", "bank_type", "banks", "npa_ratio", "previous_npa_ratio", "delta")


def delta_stats(spark: SparkSession, root: str) -> DataFrame:
    return metrics.delta_stats(_panel(spark, root))


def bank_counts(spark: SparkSession, root: str) -> DataFrame:
    return metrics.bank_counts(_panel(spark, root))


def bank_counts_approx(spark: SparkSession, root: str) -> DataFrame:
    return metrics.bank_counts_approx(_panel(spark, root))


def share_vs_exposure(spark: SparkSession, root: str) -> DataFrame:
    return metrics.share_vs_exposure(_panel(spark, root))


def explain_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return metrics.explain_anomalies(_panel(spark, root))


def spike_explanations(spark: SparkSession, root: str) -> DataFrame:
    return metrics.spike_explanations(_panel(spark, root))


def skew_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.skew_summary(_panel(spark, root))


def trend_extremes(spark: SparkSession, root: str) -> DataFrame:
    return summaries.trend_extremes(_panel(spark, root))


def spread_trend(spark: SparkSession, root: str) -> DataFrame:
    return summaries.spread_trend(_panel(spark, root))


def concentration_trend(spark: SparkSession, root: str) -> DataFrame:
    return summaries.concentration_trend(_panel(spark, root))


def npa_change_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Each segment's yearly change in bad loans, split into what caused it."""
    return changes.npa_change_bridge(_panel(spark, root))


def deterioration_spells(spark: SparkSession, root: str) -> DataFrame:
    """Every unbroken rise of a bank's ratio, to find slow deterioration."""
    return changes.deterioration_spells(_panel(spark, root))


def report_as_of(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Segment ratios of the report as filed before ``cutoff``, beside today's."""
    return changes.report_as_of(_clean(spark, root, keep=("loaded_at",)), cutoff)


# -------------------------------------------------------------- panel checks


def name_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.name_variants(_panel(spark, root))


def similar_bank_names(spark: SparkSession, root: str) -> DataFrame:
    """Names of the panel that differ by one or two characters, such as typing errors."""
    return quality.similar_bank_names(_panel(spark, root))


def duplicate_bank_years(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_bank_years(_panel(spark, root))


def ratio_consistency(spark: SparkSession, root: str) -> DataFrame:
    return quality.ratio_consistency(_panel(spark, root))


def panel_year_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.panel_year_gaps(_panel(spark, root))


# ------------------------------------------------------------- report checks


def segment_disagreement(spark: SparkSession, root: str) -> DataFrame:
    return quality.segment_disagreement(cleaning.annotate_report(_lines(spark, root), segments="both"))


def unparsed_cells(spark: SparkSession, root: str) -> DataFrame:
    """Suspect number cells of bank lines, stored as a quarantine table and read back."""
    suspect = quality.unparsed_cells(cleaning.annotate_report(_lines(spark, root)))
    table = VersionedTable(spark, output_path(spark, root, "unparsed_cells_quarantine"))
    table.write(suspect)
    return table.read().select(*suspect.columns)


def undated_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.undated_lines(cleaning.annotate_report(_lines(spark, root)))


def revised_bank_years(spark: SparkSession, root: str) -> DataFrame:
    return quality.revised_bank_years(_clean(spark, root, keep=("loaded_at",)))


def subtotal_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every subtotal and system total of the report beside the sum of the bank lines it covers."""
    return quality.subtotal_reconciliation(_lines(spark, root))


def report_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.report_quality_summary(cleaning.annotate_report(_lines(spark, root)))


# ------------------------------------------------ report straight to metrics


def weighted_vs_simple_from_report(spark: SparkSession, root: str) -> DataFrame:
    return metrics.weighted_vs_simple(_clean(spark, root))


def yoy_change_from_report(spark: SparkSession, root: str) -> DataFrame:
    return metrics.yoy_change(_clean_shared(spark, root), tie_break=REPORT_TIE_BREAK)


def growth_divergence_from_report(spark: SparkSession, root: str) -> DataFrame:
    return metrics.growth_divergence(_clean(spark, root))


def dispersion_from_report(spark: SparkSession, root: str) -> DataFrame:
    return metrics.dispersion(_clean_shared(spark, root))


def top_n_concentration_from_report(spark: SparkSession, root: str) -> DataFrame:
    return metrics.top_n_concentration(_clean_shared(spark, root), tie_break=REPORT_TIE_BREAK)


def volatility_from_report(spark: SparkSession, root: str) -> DataFrame:
    return metrics.volatility(_clean(spark, root))


def zscore_anomalies_from_report(spark: SparkSession, root: str) -> DataFrame:
    return metrics.zscore_anomalies(_clean_shared(spark, root), tie_break=REPORT_TIE_BREAK)


def weighted_vs_simple_backfill(spark: SparkSession, root: str) -> DataFrame:
    return metrics.weighted_vs_simple(_clean(spark, root, "subtotals"))


def dispersion_backfill(spark: SparkSession, root: str) -> DataFrame:
    return metrics.dispersion(_clean_shared(spark, root, "subtotals"))




def segment_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How far each bank alone moves its segment's weighted NPA ratio."""
    return metrics.segment_drivers(_panel(spark, root))


def bank_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Banks of the report that deserve a closer look, with the findings against them.

    A bank is listed for an anomalous jump, a place among a year's five largest
    holders of bad loans, or bad loans that outgrew its lending.
    """
    return metrics.bank_watchlist(_clean_shared(spark, root), tie_break=REPORT_TIE_BREAK)
