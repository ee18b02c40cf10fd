"""Cleaning: raw report lines to the typed bank x year panel.

The steps, each usable on its own:

* ``normalize_names``  - match key and sentence-case display name;
* ``classify_by_rules`` - segment from ordered name patterns;
* ``parse_numbers``    - amount and ratio cells to DOUBLE;
* ``drop_summary_rows`` - keep bank lines only;
* ``clean_report``     - the whole job, years filled before lines are dropped;
* ``deduplicate_panel`` / ``keep_first_filing`` / ``latest_filings`` - one row
  per bank and year by different rules.

Deduplication keeps a row by an aggregate (``max``/``min`` of a struct), which
Spark pre-aggregates on the map side, so a bank-year with very many copies is
reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from npaflow.functions.names import display_name, name_key
from npaflow.functions.numbers import NULL_TOKENS, parse_amount
from npaflow.functions.rules import (
    DEFAULT_SEGMENT_RULES,
    FOREIGN_BANKS,
    SUBTOTAL_LABELS,
    SUMMARY_PHRASES,
    classify_segment,
    is_summary_name,
    subtotal_label,
)
from npaflow.operators.ordered import (
    DEFAULT_BUCKET_LINES,
    backfill_labels,
    continue_files,
    document_structure,
    drop_helpers,
    year_from_marker,
)
from npaflow.schema import CLEAN_COLUMNS, PANEL_COLUMNS

# Report cells and the panel columns they become.
NUMBER_CELLS = {"gross_npas": "gross_npas", "gross_advances": "gross_advances", "gross_npas_to_gr": "npa_ratio"}


def normalize_names(df: DataFrame, col: str = "banks") -> DataFrame:
    """Add ``name_key`` (trimmed, lower case) and ``display_name`` (sentence case)."""
    return df.withColumns({"name_key": name_key(col), "display_name": display_name(col)})


def classify_by_rules(
    df: DataFrame, key_col: str = "name_key", rules=DEFAULT_SEGMENT_RULES, default: str = FOREIGN_BANKS, out_col: str = "bank_type"
) -> DataFrame:
    """Add the segment of the first rule whose pattern matches ``key_col``."""
    return df.withColumn(out_col, classify_segment(F.col(key_col), rules, default))


def parse_numbers(df: DataFrame, cells: dict[str, str] | None = None, null_tokens=NULL_TOKENS) -> DataFrame:
    """Replace text cells with parsed DOUBLEs; ``cells`` maps input to output column."""
    cells = NUMBER_CELLS if cells is None else cells
    parsed = {out: parse_amount(F.col(src), null_tokens) for src, out in cells.items()}
    dropped = [src for src in cells if src not in parsed]
    return df.withColumns(parsed).drop(*dropped)


def drop_summary_rows(df: DataFrame, key_col: str = "name_key", phrases=SUMMARY_PHRASES) -> DataFrame:
    """Keep bank lines: drop NULL or empty names, subtotals, totals and footnotes."""
    return df.where(~is_summary_name(F.col(key_col), phrases))


def annotate_report(
    lines: DataFrame,
    segments: str = "rules",
    rules=DEFAULT_SEGMENT_RULES,
    subtotals=None,
    null_tokens=NULL_TOKENS,
    bucket_lines: int = DEFAULT_BUCKET_LINES,
    more_phrases: tuple[str, ...] = (),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Every report line with its block, filled year, names, segments and parsed numbers.

    Adds: line_no, block_id, block_marker, filled_year, name_key, display_name,
    rule_bank_type, bank_type (by ``segments``: "rules" or "subtotals"),
    is_bank_line, and the parsed gross_npas_value, gross_advances_value, npa_ratio_value.
    Nothing is dropped; the raw cells are kept. ``more_phrases`` mark further lines as
    no bank lines, besides the default ones: plain text in any case. ``earlier`` has the
    ``file_states`` of files whose first lines came before ``lines``.
    """
    if segments not in ("rules", "subtotals", "both"):
        raise ValueError("segments must be 'rules', 'subtotals' or 'both'")
    # Numbers are parsed first: they are shorter than their text when the lines are shuffled and sorted.
    numbers = {f"{out}_value": parse_amount(cell, null_tokens) for cell, out in NUMBER_CELLS.items()}
    s = document_structure(lines.withColumns(numbers), bucket_lines=bucket_lines)
    if earlier is not None:
        s = continue_files(s, earlier)
    s = normalize_names(s)
    if segments in ("subtotals", "both"):
        labels = SUBTOTAL_LABELS if subtotals is None else subtotals
        s = backfill_labels(s, subtotal_label(F.col("name_key"), labels), out_col="backfill_bank_type")
    s = drop_helpers(s)
    s = s.withColumns(
        {
            "filled_year": year_from_marker("block_marker"),
            "rule_bank_type": classify_segment(F.col("name_key"), rules),
            "is_bank_line": ~is_summary_name(F.col("name_key"), (*SUMMARY_PHRASES, *(F.lower(F.lit(p)) for p in more_phrases if p))),
        }
    )
    if segments == "rules":
        s = s.withColumn("bank_type", F.col("rule_bank_type"))
    elif segments == "subtotals":
        s = s.withColumn("bank_type", F.col("backfill_bank_type"))
    return s


def clean_report(
    lines: DataFrame,
    segments: str = "rules",
    rules=DEFAULT_SEGMENT_RULES,
    subtotals=None,
    null_tokens=NULL_TOKENS,
    bucket_lines: int = DEFAULT_BUCKET_LINES,
    keep: tuple[str, ...] = (),
    more_phrases: tuple[str, ...] = (),
) -> DataFrame:
    """Raw report lines to the clean panel, one row per bank line.

    Years are filled from the line's block before summary lines are dropped,
    so a year written on a subtotal line still reaches the banks below it.
    ``segments="subtotals"`` takes the segment from the next subtotal line in
    the block instead of the name rules. ``more_phrases`` are the caller's own phrases
    of footnotes and totals, in any case. Nothing is deduplicated.

    Columns: line_id, report_file, year, bank_type, banks, gross_npas,
    gross_advances, npa_ratio, plus any ``keep`` columns of the input.
    """
    if segments not in ("rules", "subtotals"):
        raise ValueError("segments must be 'rules' or 'subtotals'")
    return bank_lines(annotate_report(lines, segments, rules, subtotals, null_tokens, bucket_lines, more_phrases), keep)


def bank_lines(annotated: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The clean panel from lines that ``annotate_report`` has marked; columns as ``clean_report``."""
    return annotated.where(F.col("is_bank_line")).select(
        "line_id",
        "report_file",
        F.col("filled_year").alias("year"),
        "bank_type",
        F.col("display_name").alias("banks"),
        F.col("gross_npas_value").alias("gross_npas"),
        F.col("gross_advances_value").alias("gross_advances"),
        F.col("npa_ratio_value").alias("npa_ratio"),
        *keep,
    )


def deduplicate_panel(panel: DataFrame) -> DataFrame:
    """One row per (banks, year); a NULL year is its own group.

    The kept row is the greatest by (bank_type, gross_npas, gross_advances,
    npa_ratio), so the choice is deterministic and a second run changes nothing.
    """
    rest = [c for c in PANEL_COLUMNS if c not in ("banks", "year")]
    kept = panel.groupBy("banks", "year").agg(F.max(F.struct(*rest)).alias("_row"))
    return kept.select(*[F.col(c) if c in ("banks", "year") else F.col(f"_row.{c}").alias(c) for c in PANEL_COLUMNS])


def keep_first_filing(clean: DataFrame) -> DataFrame:
    """One row per (banks, year): the one with the smallest line_id."""
    rest = [c for c in clean.columns if c not in ("banks", "year", "line_id")]
    kept = clean.groupBy("banks", "year").agg(F.min(F.struct("line_id", *rest)).alias("_row"))
    return kept.select(*[F.col(c) if c in ("banks", "year") else F.col(f"_row.{c}").alias(c) for c in clean.columns])


def latest_filings(clean: DataFrame, then_by: tuple[str, ...] = (), among: Column | None = None) -> DataFrame:
    """One row per (banks, year): latest ``loaded_at``, then greatest ``line_id``, then ``then_by``.

    The rule is a maximum, so merging batches in any order, or one at a time,
    gives the same panel. With a condition ``among``, a column ``among`` also holds the latest
    of the rows that meet it (a struct, NULL if there is none).
    """
    order = ("loaded_at", "line_id", *then_by)
    rest = [c for c in clean.columns if c not in ("banks", "year", *order)]
    row = F.struct(*order, *rest)
    if among is None:
        kept = clean.groupBy("banks", "year").agg(F.max(row).alias("_row"))
    else:
        # The other rows have a maximum of their own, so that no row is shuffled twice.
        met = F.coalesce(among, F.lit(False))
        kept = clean.groupBy("banks", "year").agg(F.max(F.when(met, row)).alias("among"), F.max(F.when(~met, row)).alias("_others"))
        kept = kept.withColumn("_row", F.greatest("among", "_others"))
    columns = [F.col(c) if c in ("banks", "year") else F.col(f"_row.{c}").alias(c) for c in clean.columns]
    return kept.select(*columns, *([] if among is None else ["among"]))


def merge_filings(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Latest filings of a stored panel and its updates.

    Where both hold the same line, the update wins: it was cleaned later, maybe by
    changed rules.
    """
    both = stored.withColumn("_new", F.lit(False)).unionByName(updates.withColumn("_new", F.lit(True)))
    return latest_filings(both, then_by=("_new",)).drop("_new")


def clean_columns() -> list[str]:
    """Column order of a cleaned panel with lineage."""
    return list(CLEAN_COLUMNS)
