"""The end-to-end risk report: clean the raw report, store the panel, then
compute and store the seven credit-risk metrics.

The panel is stored once and every metric reads the stored table, so the
cleaning runs once and the metrics start from files, not from its lineage. The
panel and all metrics become visible together, by one commit: readers never see
tables of two different runs, and a run that stops halfway changes nothing.

Metrics can also be published as ordered files, which read in report order when taken
by name. Each file then holds a range of that order, so a reader who wants the latest
year or the highest scores needs only the first ones.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from npaflow.operators import cleaning, metrics
from npaflow.operators.roles import PanelRoles
from npaflow.plans.tables import PANEL, REPORT_LINES, output_path, read_table
from npaflow.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, REPORT_TIE_BREAK
from npaflow.sources.report import file_offsets
from npaflow.sources.versioned import VersionedTable

# The seven metrics of the report, by the name they are stored under.
RISK_METRICS = {
    "yoy_change": metrics.yoy_change,
    "weighted_vs_simple": metrics.weighted_vs_simple,
    "growth_divergence": metrics.growth_divergence,
    "dispersion": metrics.dispersion,
    "top_n_concentration": metrics.top_n_concentration,
    "volatility": metrics.volatility,
    "zscore_anomalies": metrics.zscore_anomalies,
}

# Metrics that order a bank's or a year's rows, and so need to break ties.
_ORDERED = ("yoy_change", "top_n_concentration", "zscore_anomalies")

# Columns by which each metric is read, and whether they descend.
REPORT_ORDER = {
    "yoy_change": {"year": True, "bank_type": False, "banks": False},
    "weighted_vs_simple": {"year": True, "bank_type": False},
    "growth_divergence": {"credit_risk_divergence_vector": True},
    "dispersion": {"year": True, "bank_type": False},
    "top_n_concentration": {"year": True, "risk_rank": False},
    "volatility": {"coefficient_of_variation": True},
    "zscore_anomalies": {"statistical_z_score": True},
}

# What the metrics measure, in the order of the combined layout.
MEASURES = {
    "bank_npa_ratio": "double", "bank_yoy_basis_point_change": "double",
    "segment_weighted_npa_ratio": "double", "segment_yoy_basis_point_change": "double",
    "simple_average_npa_ratio": "double", "asset_weighted_npa_ratio": "double", "variance_skew": "double",
    "total_years": "int", "total_advances_growth_pct": "double", "total_npa_growth_pct": "double",
    "credit_risk_divergence_vector": "double",
    "floor_minimum": "double", "median_npa_ratio": "double", "ceiling_maximum": "double", "inter_bank_spread": "double",
    "risk_rank": "int", "gross_npas": "double", "individual_share_of_system_npa": "double",
    "cumulative_top_n_concentration_pct": "double",
    "reporting_years": "bigint", "historical_mean_npa": "double", "npa_variance": "double", "coefficient_of_variation": "double",
    "current_npa_ratio": "double", "anomalous_jump_basis_points": "double", "statistical_z_score": "double",
}

_SUMMARY = T.StructType(
    [
        T.StructField("output", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
    ]
)


def risk_metrics(panel: DataFrame, roles: PanelRoles = PanelRoles(), tie_break: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """All seven metrics of a panel, by name; ``tie_break`` columns order rows that tie."""
    options = {"tie_break": tuple(tie_break)} if tie_break else {}
    return {name: roles.measure(metric, panel, **(options if name in _ORDERED else {})) for name, metric in RISK_METRICS.items()}


def combine_metrics(results: dict[str, DataFrame], roles: PanelRoles = PanelRoles(), entity_type: str = "string", first: Sequence[str] = ()) -> DataFrame:
    """All rows of several metrics in one layout.

    Columns: metric (the name in ``results``), any ``first`` columns, period, segment,
    entity, then all measures; NULL where a metric doesn't have one.
    """
    layout = {roles.period: "int", roles.segment: "string", roles.entity: entity_type, **MEASURES}

    def fitted(name: str, df: DataFrame) -> DataFrame:
        cells = [(F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in layout.items()]
        return df.select(F.lit(name).alias("metric"), *first, *cells)

    return reduce(DataFrame.unionByName, [fitted(name, df) for name, df in results.items()])


def store_risk_report(lines: DataFrame, target: str, segments: str = "rules") -> dict[str, DataFrame]:
    """Clean ``lines`` and store the panel and its seven metrics at ``target``, replacing an earlier run's.

    Document order breaks ties. Returns the stored tables by name, ``panel`` first.
    """
    tables = VersionedTable(lines.sparkSession, target)
    clean = cleaning.clean_report(lines, segments=segments).select(*CLEAN_COLUMNS)
    # Every metric reads all years, so the panel keeps the report's order: sorting it into
    # years would shuffle all of it once more.
    staged = {"panel": tables.stage(clean, "panel")}
    panel = lines.sparkSession.read.schema(CLEAN_SCHEMA).parquet(staged["panel"])
    for name, result in risk_metrics(panel, tie_break=REPORT_TIE_BREAK).items():
        staged[name] = tables.stage(result, name)
    tables.commit(staged)
    return read_risk_report(lines.sparkSession, target)


def read_risk_report(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The tables that the latest complete run stored at ``target``, all of the same run."""
    paths = VersionedTable(spark, target).latest_paths()
    panel = spark.read.schema(CLEAN_SCHEMA).parquet(paths["panel"])
    return {"panel": panel, **{name: spark.read.parquet(paths[name]) for name in RISK_METRICS}}


def run_risk_report(lines: DataFrame, target: str, segments: str = "rules") -> DataFrame:
    """``store_risk_report``, returning one row per stored table: output, rows, path."""
    stored = store_risk_report(lines, target, segments)
    paths = VersionedTable(lines.sparkSession, target).latest_paths()
    return lines.sparkSession.createDataFrame([(name, df.count(), paths[name]) for name, df in stored.items()], _SUMMARY)


def risk_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the risk report over the data folder ``root``; outputs go to the shared folder."""
    return run_risk_report(read_table(spark, root, REPORT_LINES), output_path(spark, root, "risk_report"))


def risk_report_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Run the risk report and return all rows of its metric tables, read back, in one layout."""
    stored = store_risk_report(read_table(spark, root, REPORT_LINES), output_path(spark, root, "risk_report_outputs"))
    return combine_metrics({name: stored[name] for name in RISK_METRICS})


def _in_order(result: DataFrame, order: dict[str, bool]) -> list[Column]:
    """Sort keys: ``order`` (column: descending), then all other columns; NULL is lowest."""
    keys = [F.col(c).desc_nulls_last() if down else F.col(c).asc_nulls_first() for c, down in order.items()]
    layout = ("year", "bank_type", "banks", *MEASURES)
    return keys + [F.col(c).asc_nulls_first() for c in layout if c in result.columns and c not in order]


def number_rows(files: DataFrame, at: str = "position") -> DataFrame:
    """Number the rows of Parquet files 1, 2, 3... as they stand when the files are read in name order."""
    rows = files.select("*", F.col("_metadata.file_path").alias("report_file"), F.col("_metadata.row_index").alias("_row"))
    before = file_offsets(rows.groupBy("report_file").agg(F.count("*").alias("_file_n"))).select("report_file", "_file_offset")
    return rows.join(before, "report_file").select(*files.columns, (F.col("_file_offset") + F.col("_row") + 1).alias(at))


def publish_metrics(panel: DataFrame, target: str, tie_break: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """Store the seven metrics of a panel of banks at ``target`` as files in report order.

    Newest years or highest scores come first. Spark cuts the order into ranges and sorts
    each one in a task of its own. All metrics are replaced together. Returns what the files
    hold, by metric, with each row's ``position``.
    """
    spark = panel.sparkSession
    tables = VersionedTable(spark, target)
    results = risk_metrics(panel, tie_break=tie_break)
    tables.commit({name: tables.stage(df.orderBy(*_in_order(df, REPORT_ORDER[name])), name) for name, df in results.items()})
    paths = tables.latest_paths()
    return {name: number_rows(spark.read.parquet(paths[name])) for name in results}


def publish_risk_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish the stored panel's metrics as ordered files and return their rows with positions."""
    published = publish_metrics(read_table(spark, root, PANEL), output_path(spark, root, "published_metrics"))
    return combine_metrics(published, first=["position"])
