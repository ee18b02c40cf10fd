"""Panel storage, CSV export and reloading of exports.

Stored tables are ``VersionedTable`` folders: saving writes a new version and
commits it, so an overwrite never deletes files and a reader never sees a
half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from npaflow.functions.names import trim_spaces
from npaflow.functions.rules import SEGMENT_LABELS
from npaflow.operators.cleaning import merge_filings
from npaflow.schema import CLEAN_COLUMNS, PANEL_COLUMNS, PANEL_SCHEMA
from npaflow.session import materialize
from npaflow.sources.versioned import VersionedTable

# CSV options for panel exports: header line, NULL as an empty cell, RFC 4180
# quoting (quotes doubled), and cells kept exactly (no trimming of spaces, line
# breaks inside quotes).
EXPORT_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A plain decimal number: optional sign, digits with optional fraction or a
# bare fraction, optional exponent, and nothing after it, not even a line break. No separators, percent signs or words.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


# A file whose cells may hold line breaks is read by one task, so files stay small.
ROWS_PER_FILE = 1_000_000

# Up to so many keys of 8 bytes are sent to every executor; more are joined by a shuffle.
BROADCAST_KEYS = 5_000_000


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read a panel stored as Parquet, keeping the panel columns."""
    return spark.read.parquet(path).select(*PANEL_COLUMNS)


def _stored_schema(df: DataFrame) -> T.StructType:
    return T.StructType([df.schema[c] for c in df.columns])


def save_panel(panel: DataFrame, root: str, partition_by: str = "year") -> DataFrame:
    """Store ``panel`` as the new version of the table at ``root``, partitioned by year.

    Rows are gathered by year first, so that a year has few files. Earlier versions
    stay on disk but are no longer part of the table. NULL years get their own
    partition. Returns the stored table read back.
    """
    spark = panel.sparkSession
    table = VersionedTable(spark, root, schema=_stored_schema(panel))
    table.write(panel.hint("rebalance", partition_by), partition_by=[partition_by])
    return read_saved_panel(spark, root, panel.columns, schema=_stored_schema(panel))


def read_saved_panel(spark: SparkSession, root: str, columns=tuple(CLEAN_COLUMNS), schema: T.StructType | None = None) -> DataFrame:
    """The latest saved version of the panel table at ``root``."""
    table = VersionedTable(spark, root, schema=schema)
    return table.read().select(*columns)


def merge_into_panel(updates: DataFrame, root: str) -> DataFrame:
    """Merge the latest filings of bank-years into the panel table at ``root``; returns the table.

    Each year is a slot of its own, and only years with updates are written anew. All of
    them change at once. Rows with a NULL year are kept together, like a year.

    Only bank-years that both sides may hold are compared, found by hashes of their keys.
    All other rows are copied as they are, without a shuffle.
    """
    spark = updates.sparkSession
    table = VersionedTable(spark, root)
    slot = F.concat(F.lit("year-"), F.coalesce(F.col("year").cast("string"), F.lit("none")))
    key = F.xxhash64("banks", "year").alias("_key")

    written = materialize(updates, "panel-updates")
    years = [r[0] for r in written.select(slot).distinct().collect()]
    stored = [s for s in table.latest_paths() if s in years]
    if stored:
        old = table.read(stored).select(*updates.columns)
        shared = materialize(old.select(key).join(written.select(key), "_key", "left_semi").distinct(), "shared-keys")
        if shared.count() <= BROADCAST_KEYS:
            shared = F.broadcast(shared)
        old, new = old.select("*", key), written.select("*", key)
        contested = merge_filings(*[side.join(shared, "_key", "left_semi").drop("_key") for side in (old, new)])
        merged = old.unionByName(new).join(shared, "_key", "left_anti").drop("_key").unionByName(contested.select(*updates.columns))
    else:
        merged = written.hint("rebalance", "year")
    path = table.stage(merged.withColumn("panel_slot", slot), "years", partition_by=["panel_slot"], configure=lambda w: w.option("compression", "zstd"))
    # A first load without rows still makes the table readable.
    table.commit({y: f"{path}/panel_slot={y}" for y in years} or {"empty": table.stage(updates.limit(0), "empty")})
    return table.read().select(*updates.columns)


def export_panel_csv(panel: DataFrame, folder: str) -> DataFrame:
    """Export the panel columns as headed CSV files, a new version in ``folder``.

    Returns the written files read back with the panel schema.
    """
    spark = panel.sparkSession
    table = VersionedTable(spark, folder, fmt="csv", read_options=EXPORT_CSV_OPTIONS, schema=PANEL_SCHEMA)
    table.write(panel.select(*PANEL_COLUMNS), configure=lambda w: w.options(**EXPORT_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE))
    return table.read()


def read_panel_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read panel CSV files written by ``export_panel_csv`` with the panel schema."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(PANEL_SCHEMA).options(**EXPORT_CSV_OPTIONS).csv(paths)


def validate_panel_export(cells: DataFrame) -> DataFrame:
    """Check every export row against the panel schema.

    ``cells`` has export_row and the six panel columns as text. Cells are
    trimmed of spaces. Adds ``reason`` (NULL for a valid row) and the typed
    columns ``year_value`` ... ``npa_ratio_value``.
    """
    t = {c: trim_spaces(c) for c in PANEL_COLUMNS}

    def number_ok(c):
        return t[c].isNull() | (t[c] == "") | t[c].rlike(PLAIN_NUMBER)

    def number_value(c):
        return F.when(t[c].isNull() | (t[c] == ""), F.lit(None).cast("double")).otherwise(t[c].try_cast("double"))

    reason = (
        F.when(t["year"].isNull() | ~t["year"].rlike(r"^[0-9]{4}\z"), F.lit("year is not four digits"))
        .when(t["bank_type"].isNull() | ~t["bank_type"].isin(*SEGMENT_LABELS), F.lit("unknown bank_type"))
        .when(t["banks"].isNull() | (t["banks"] == ""), F.lit("empty banks"))
        .when(~number_ok("gross_npas"), F.lit("gross_npas is not a number"))
        .when(~number_ok("gross_advances"), F.lit("gross_advances is not a number"))
        .when(~number_ok("npa_ratio"), F.lit("npa_ratio is not a number"))
    )
    return cells.withColumns(
        {
            "reason": reason,
            "year_value": t["year"].try_cast("int"),
            "bank_type_value": t["bank_type"],
            "banks_value": t["banks"],
            "gross_npas_value": number_value("gross_npas"),
            "gross_advances_value": number_value("gross_advances"),
            "npa_ratio_value": number_value("npa_ratio"),
        }
    )


def load_panel_export(cells: DataFrame, quarantine_root: str) -> DataFrame:
    """Typed panel rows from export cells; rows that do not fit go to quarantine.

    The quarantine table (a new version under ``quarantine_root``) holds the
    raw cells of every invalid row with its export_row and reason.

    Columns: export_row, year, bank_type, banks, gross_npas, gross_advances, npa_ratio.
    """
    checked = validate_panel_export(cells)
    bad = checked.where(F.col("reason").isNotNull()).select("export_row", "reason", *[c for c in cells.columns if c != "export_row"])
    VersionedTable(cells.sparkSession, quarantine_root).write(bad)
    good = checked.where(F.col("reason").isNull())
    return good.select(
        "export_row",
        F.col("year_value").alias("year"),
        F.col("bank_type_value").alias("bank_type"),
        F.col("banks_value").alias("banks"),
        F.col("gross_npas_value").alias("gross_npas"),
        F.col("gross_advances_value").alias("gross_advances"),
        F.col("npa_ratio_value").alias("npa_ratio"),
    )
