"""Data-quality checks on reports and panels.

Each check returns the offending rows (or a per-file summary) so that a load
can be inspected before the metrics run: spelling variants that split a
bank's history, duplicate bank-years, ratios that disagree with the amounts,
cells that are not numbers, lines with no year, segments that disagree
between name rules and subtotal lines, bank-years refiled later, and files
whose own totals disagree with their lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from npaflow.functions.names import match_key, name_key
from npaflow.functions.numbers import NULL_TOKENS, cell_has_digit, is_null_token, number_prefix, parse_amount
from npaflow.functions.rounding import round_half_away as rnd
from npaflow.functions.rules import SYSTEM_TOTAL, is_summary_name, subtotal_label
from npaflow.operators.ordered import DEFAULT_BUCKET_LINES, document_structure, running_counts, year_from_marker
from npaflow.schema import PANEL_COLUMNS
from npaflow.session import materialize

NUMBER_CELL_NAMES = ("gross_npas", "gross_advances", "gross_npas_to_gr")


def name_variants(panel: DataFrame) -> DataFrame:
    """Names that differ only in case, spacing or punctuation.

    ``match_key`` keeps the lower-case letters and digits of a name. Keys with at
    least two distinct spellings are returned with the sorted spellings.

    Columns: match_key, variants, variant_count, rows.
    """
    k = panel.withColumn("match_key", match_key("banks"))
    per_name = k.groupBy("match_key", "banks").agg(F.count(F.lit(1)).alias("c"))
    g = per_name.groupBy("match_key").agg(
        F.array_sort(F.collect_list("banks")).alias("variants"),
        F.sum("c").cast("bigint").alias("rows"),
    )
    g = g.withColumn("variant_count", F.size("variants"))
    return g.where(F.col("variant_count") >= 2).select("match_key", "variants", "variant_count", "rows")


# Up to this length, names are matched by what is left when letters are taken out; the
# number of such remainders grows with the square of the length.
SHORT_NAME = 64


def _remainders(name: str) -> Column:
    """Hashes of a text and of all that is left of it without any one or two characters."""
    without = "concat(left({0}, {1} - 1), substr({0}, {1} + 1))"
    one = without.format(name, "i")
    two = f"transform(sequence(i, length({name})), j -> IF(j < length({name}), {without.format(one, 'j')}, {one}))"
    every = f"flatten(transform(sequence(1, length({name})), i -> {two}))"
    return F.expr(f"transform(array_distinct(concat(array({name}), IF(length({name}) > 0, {every}, array()))), r -> xxhash64(r))")


def _thirds(name: str, own: bool) -> Column:
    """Hashes of the thirds of a text, or (not ``own``) of all pieces that may stand for a third of one up to two characters shorter."""
    piece = f"xxhash64(n, k, substr({name}, 1 + k * (n div 3) + shift, n div 3))"
    lengths, shifts = (f"array(length({name}))", "array(0)") if own else (f"sequence(length({name}) - 2, length({name}))", "sequence(-2, 2)")
    return F.expr(f"array_distinct(flatten(flatten(transform({lengths}, n -> transform(sequence(0, 2), k -> transform({shifts}, shift -> {piece}))))))")


def similar_bank_names(panel: DataFrame) -> DataFrame:
    """Pairs of names that differ by at most two characters put in, left out or replaced.

    Case doesn't count. ``shared_years`` counts the years in which both names have rows;
    0 suggests one bank under two spellings.

    Two such names are equal once up to two characters are taken out of each, so
    only names that share such a remainder are compared. Of names too long for that, one
    third stands unchanged in the other name, moved by at most two characters.

    Columns: banks, similar_banks, edit_distance, shared_years.
    """
    years = F.array_compact(F.collect_set("year"))
    names = materialize(panel.where(F.col("banks").isNotNull()).groupBy("banks").agg(years.alias("years")).withColumn("low", F.lower("banks")), "names")
    short, long = names.where(F.length("low") <= SHORT_NAME), names.where(F.length("low") > SHORT_NAME - 2)

    def meet(a: DataFrame, b: DataFrame) -> DataFrame:
        # A name has hundreds of keys, which size estimates don't see: these are never broadcast.
        a, b = a.toDF("banks", "key"), b.toDF("similar_banks", "key").hint("merge")
        return a.join(b, "key").select("banks", "similar_banks")

    remainders = short.select("banks", F.explode(_remainders("low")).alias("key"))
    thirds, places = (long.select("banks", F.explode(_thirds("low", own)).alias("key")) for own in (True, False))
    pairs = meet(remainders, remainders).where("banks < similar_banks").union(
        meet(thirds, places).where("banks != similar_banks").select(F.least("banks", "similar_banks"), F.greatest("banks", "similar_banks"))
    ).distinct()
    other = names.select(F.col("banks").alias("similar_banks"), F.col("years").alias("other_years"), F.col("low").alias("other_low"))
    distance = F.levenshtein("low", "other_low", 2)
    return pairs.join(names, "banks").join(other, "similar_banks").withColumn("edit_distance", distance).where("edit_distance >= 0").select(
        "banks", "similar_banks", "edit_distance", F.size(F.array_intersect("years", "other_years")).cast("bigint").alias("shared_years")
    )


def duplicate_bank_years(panel: DataFrame) -> DataFrame:
    """Bank-years with more than one row, and whether the copies disagree.

    Distinct rows are counted with NULLs equal (a grouping, not ``count(distinct)``).

    Columns: banks, year, row_count, distinct_rows, conflicting.
    """
    per_row = panel.groupBy(*PANEL_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    g = per_row.groupBy("banks", "year").agg(
        F.sum("c").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return g.where(F.col("row_count") > 1).select(
        "banks", "year", "row_count", "distinct_rows", (F.col("distinct_rows") > 1).alias("conflicting")
    )


def ratio_consistency(panel: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Rows whose reported ratio differs from NPAs / advances x 100 by more than
    ``tolerance`` after the recomputed ratio is rounded to 2 places. A difference
    of exactly ``tolerance`` is not flagged.

    Columns: year, bank_type, banks, npa_ratio, recomputed_npa_ratio, difference.
    """
    rows = panel.where(
        F.col("npa_ratio").isNotNull() & F.col("gross_npas").isNotNull() & (F.col("gross_advances") > 0)
    )
    rec = F.col("gross_npas") / F.col("gross_advances") * 100
    r = rows.withColumn("_rec", rec)
    flagged = r.where(rnd(F.abs(F.col("npa_ratio") - rnd("_rec")), 9) > tolerance)
    return flagged.select(
        "year",
        "bank_type",
        "banks",
        "npa_ratio",
        rnd("_rec").alias("recomputed_npa_ratio"),
        rnd(F.col("npa_ratio") - F.col("_rec")).alias("difference"),
    )


def panel_year_gaps(panel: DataFrame) -> DataFrame:
    """Every year missing between a bank's first and last year, with the years around it.

    Works on distinct (bank, year) pairs, so a bank with many copies of a year
    costs one row per year.

    Columns: banks, missing_year, previous_year, next_year.
    """
    years = panel.where(F.col("year").isNotNull()).select("banks", "year").distinct()
    w = Window.partitionBy("banks").orderBy("year")
    pairs = years.withColumn("next_year", F.lead("year").over(w)).where(F.col("next_year") - F.col("year") > 1)
    gaps = pairs.select(
        "banks",
        F.explode(F.sequence(F.col("year") + 1, F.col("next_year") - 1)).alias("missing_year"),
        F.col("year").alias("previous_year"),
        "next_year",
    )
    return gaps.select("banks", F.col("missing_year").cast("int"), F.col("previous_year").cast("int"), F.col("next_year").cast("int"))


def unparsed_cells(annotated: DataFrame, null_tokens=NULL_TOKENS) -> DataFrame:
    """Number cells of bank lines that were neither a number nor a null token.

    ``annotated`` is ``annotate_report`` output. A cell is suspect when no digit
    remains after commas and spaces are removed, or when it has a digit but
    does not start with a number. ``parsed_value`` is what parsing gave: NULL
    or 0.0.

    Columns: line_id, column_name, report_file, cell_text, parsed_value.
    """
    kept = annotated.where(F.col("is_bank_line"))
    cells = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("cell_text"))
            for name in NUMBER_CELL_NAMES
        ]
    )
    long = kept.select("line_id", "report_file", F.explode(cells).alias("c")).select(
        "line_id", "c.column_name", "report_file", "c.cell_text"
    )
    text = F.col("cell_text")
    has_digit = cell_has_digit(text)
    suspect = ~is_null_token(text, null_tokens) & (~has_digit | (number_prefix(text) == ""))
    return long.where(suspect).withColumn(
        "parsed_value", F.when(has_digit, F.lit(0.0)).otherwise(F.lit(None).cast("double"))
    )


def undated_lines(annotated: DataFrame) -> DataFrame:
    """Bank lines left without a year, with the marker of their block if any.

    Columns: line_id, report_file, banks, marker_text.
    """
    return annotated.where(F.col("is_bank_line") & F.col("filled_year").isNull()).select(
        "line_id", "report_file", "banks", F.col("block_marker").alias("marker_text")
    )


def segment_disagreement(annotated: DataFrame) -> DataFrame:
    """Bank lines whose rule-based segment differs from the next subtotal's label
    (a missing label counts as different).

    ``annotated`` must come from ``annotate_report(..., segments="both")``.

    Columns: line_id, report_file, year, banks, rule_bank_type, backfill_bank_type.
    """
    a = annotated.where(F.col("is_bank_line"))
    differ = F.col("backfill_bank_type").isNull() | (F.col("rule_bank_type") != F.col("backfill_bank_type"))
    return a.where(differ).select(
        "line_id",
        "report_file",
        F.col("filled_year").alias("year"),
        F.col("display_name").alias("banks"),
        "rule_bank_type",
        "backfill_bank_type",
    )


def report_quality_summary(annotated: DataFrame) -> DataFrame:
    """Per report file: load time, line counts by kind and the years covered.

    Columns: report_file, loaded_at, total_lines, bank_lines, dropped_lines,
    undated_bank_lines, null_npa_lines, first_year, last_year.
    """
    bank = F.col("is_bank_line")
    kept_year = F.when(bank, F.col("filled_year"))
    g = annotated.groupBy("report_file").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(bank).alias("bank_lines"),
        F.count_if(bank & F.col("filled_year").isNull()).alias("undated_bank_lines"),
        F.count_if(bank & F.col("gross_npas_value").isNull()).alias("null_npa_lines"),
        F.min(kept_year).alias("first_year"),
        F.max(kept_year).alias("last_year"),
    )
    return g.select(
        "report_file",
        "loaded_at",
        "total_lines",
        "bank_lines",
        (F.col("total_lines") - F.col("bank_lines")).alias("dropped_lines"),
        "undated_bank_lines",
        "null_npa_lines",
        F.col("first_year").cast("int"),
        F.col("last_year").cast("int"),
    )


def revised_bank_years(clean: DataFrame) -> DataFrame:
    """Bank-years filed in more than one report file, first and latest filing compared.

    ``clean`` is ``clean_report`` output carrying ``loaded_at``. The latest filing
    is the latest load, then the greatest line; the first is the earliest
    load, then the smallest line.

    Columns: banks, year, files, first_loaded_at, latest_loaded_at,
    first_gross_advances, latest_gross_advances, first_gross_npas, latest_gross_npas.
    """
    rows = clean.where(F.col("year").isNotNull())
    filing = F.struct("loaded_at", "line_id", "gross_advances", "gross_npas")
    per_file = rows.groupBy("banks", "year", "report_file").agg(F.min(filing).alias("lo"), F.max(filing).alias("hi"))
    g = per_file.groupBy("banks", "year").agg(
        F.count(F.lit(1)).alias("files"), F.min("lo").alias("first"), F.max("hi").alias("latest")
    )
    return g.where(F.col("files") >= 2).select(
        "banks",
        "year",
        "files",
        F.col("first.loaded_at").alias("first_loaded_at"),
        F.col("latest.loaded_at").alias("latest_loaded_at"),
        F.col("first.gross_advances").alias("first_gross_advances"),
        F.col("latest.gross_advances").alias("latest_gross_advances"),
        F.col("first.gross_npas").alias("first_gross_npas"),
        F.col("latest.gross_npas").alias("latest_gross_npas"),
    )


def subtotal_reconciliation(lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Every control line of a report beside the sum of the bank lines it covers.

    A segment subtotal covers the bank lines above it, back to the subtotal before or
    the start of its year block; a system total covers all bank lines above it in
    its block. Gaps are reported less summed. Sums skip amounts that aren't reported, and are
    NULL if none is left.

    Lines are numbered by the control lines above them in their file. Lines with the
    same numbers are added up first, which leaves few rows for a block.

    Columns: line_id, report_file, year, label, bank_lines, reported_npas, summed_npas,
    npas_gap, reported_advances, summed_advances, advances_gap (2 places).
    """
    cells = lines.select("line_id", "report_file", "year", "banks", "gross_npas", "gross_advances")
    s = document_structure(cells, bucket_lines=bucket_lines).withColumn("name_key", name_key("banks"))
    is_subtotal, is_total = subtotal_label(F.col("name_key")).isNotNull(), F.col("name_key") == SYSTEM_TOTAL
    s = running_counts(s, {"subtotals": is_subtotal, "totals": is_total})
    kind = F.when(is_subtotal, F.lit("subtotal")).when(is_total, F.lit("total")).when(~is_summary_name(F.col("name_key")), F.lit("bank"))
    s = materialize(
        s.select(
            "line_id", "report_file", "block_id", "subtotals", "totals", kind.alias("kind"),
            year_from_marker("block_marker").alias("year"), F.when(kind != "bank", F.upper("name_key")).alias("label"),
            parse_amount("gross_npas").alias("npas"), parse_amount("gross_advances").alias("advances"),
        ).where("kind IS NOT NULL"),
        "control-lines",
    )
    bank = F.col("kind") == "bank"
    added = {"bank_lines": F.count_if(bank), "summed_npas": F.sum(F.when(bank, F.col("npas"))), "summed_advances": F.sum(F.when(bank, F.col("advances")))}
    block = ["report_file", "block_id"]
    parts = materialize(s.groupBy(*block, "subtotals", "totals").agg(*[c.alias(name) for name, c in added.items()]), "control-sums")

    def sums(part: str) -> DataFrame:
        return parts.groupBy(*block, part).agg(*[F.sum(name).alias(name) for name in added])

    from_start = Window.partitionBy(*block).orderBy("totals").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    of_subtotals = s.where("kind = 'subtotal'").join(sums("subtotals"), [*block, "subtotals"])
    of_totals = s.where("kind = 'total'").join(sums("totals").withColumns({name: F.sum(name).over(from_start) for name in added}), [*block, "totals"])
    columns = ["line_id", "report_file", "year", "label", "npas", "advances", *added]
    every = of_subtotals.select(*columns).unionByName(of_totals.select(*columns))
    return every.select(
        "line_id",
        "report_file",
        "year",
        "label",
        "bank_lines",
        rnd("npas").alias("reported_npas"),
        rnd("summed_npas").alias("summed_npas"),
        rnd(F.col("npas") - F.col("summed_npas")).alias("npas_gap"),
        rnd("advances").alias("reported_advances"),
        rnd("summed_advances").alias("summed_advances"),
        rnd(F.col("advances") - F.col("summed_advances")).alias("advances_gap"),
    )
