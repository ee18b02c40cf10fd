"""Credit-risk metrics over a bank x year panel.

Input is a panel with columns year, bank_type, banks, gross_npas,
gross_advances and npa_ratio (``npaflow.schema.PANEL_SCHEMA``). Ratios are in
per cent. Columns named "basis point change" hold percentage points: the name
is kept for compatibility, the unit is points of the ratio.

Design notes for large panels:

* grouped results use hash aggregates, which Spark combines on the map side,
  so a hot segment-year or bank costs one partial row per task in the shuffle;
* per-bank order (previous row) goes through ``previous_in_order``, which
  cuts the rows of very large banks into slices;
* the segment series (one row per year and segment) is joined back with a
  plain equi-join; adaptive execution broadcasts it when it is small;
* global statistics are scalar subqueries, evaluated once and inlined;
* the exact median counts each distinct ratio once per group before ranking;
* top-N per year uses ``row_number() <= n``, which Spark limits per task
  before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from npaflow.functions.rounding import round_half_away as rnd
from npaflow.functions.stats import sigma
from npaflow.operators.sequence import previous_in_order
from npaflow.schema import PANEL_TIE_BREAK
from npaflow.session import materialize

YEAR, SEG, BANK, NPA, ADV, RATIO = "year", "bank_type", "banks", "gross_npas", "gross_advances", "npa_ratio"


def _complete(panel: DataFrame) -> DataFrame:
    return panel.where(F.col(YEAR).isNotNull() & F.col(NPA).isNotNull() & F.col(ADV).isNotNull())


def _ratio_history(panel: DataFrame, tie_break: Sequence[str]) -> DataFrame:
    """What changes in ratio are found from: no other columns need to be shuffled."""
    columns = (YEAR, SEG, BANK, RATIO)
    return panel.select(*columns, *[c for c in tie_break if c not in columns])


def _weighted(npas: Column, advances: Column) -> Column:
    return F.try_divide(npas, advances) * F.lit(100.0)


def segment_series(panel: DataFrame) -> DataFrame:
    """Per (year, bank_type) over complete rows: bank_rows, the two sums and the
    unrounded weighted ratio ``w`` (NULL when advances sum to 0)."""
    g = _complete(panel).groupBy(YEAR, SEG).agg(
        F.count(F.lit(1)).alias("bank_rows"),
        F.sum(NPA).alias("total_gross_npas"),
        F.sum(ADV).alias("total_gross_advances"),
        F.avg(RATIO).alias("simple_mean"),
    )
    return g.withColumn("w", _weighted(F.col("total_gross_npas"), F.col("total_gross_advances")))


def segment_weighted_ratio(panel: DataFrame) -> DataFrame:
    """Total NPAs, total advances and the loan-weighted NPA ratio per segment and year.

    Columns: year, bank_type, bank_rows, total_gross_npas, total_gross_advances,
    weighted_npa_ratio (2 places).
    """
    s = segment_series(panel)
    return s.select(YEAR, SEG, "bank_rows", "total_gross_npas", "total_gross_advances", rnd("w").alias("weighted_npa_ratio"))


def _segment_changes(panel: DataFrame) -> DataFrame:
    s = segment_series(panel).select(YEAR, SEG, "w")
    w = Window.partitionBy(SEG).orderBy(YEAR)
    return s.withColumn("w_change", F.col("w") - F.lag("w").over(w))


def segment_yoy(panel: DataFrame) -> DataFrame:
    """Weighted NPA ratio per segment and year and its change from the segment's
    previous present year (percentage points, across gaps).

    Columns: year, bank_type, segment_weighted_npa_ratio, segment_yoy_basis_point_change.
    """
    s = _segment_changes(panel)
    return s.select(YEAR, SEG, rnd("w").alias("segment_weighted_npa_ratio"), rnd("w_change").alias("segment_yoy_basis_point_change"))


def yoy_change(panel: DataFrame, tie_break: Sequence[str] = PANEL_TIE_BREAK) -> DataFrame:
    """Each bank's change in ratio from its previous row beside its segment's change
    in weighted ratio.

    Rows whose (year, bank_type) has no complete row are dropped first, so the
    bank's previous row is the previous kept row. Changes are in percentage points.

    Columns: year, bank_type, banks, bank_npa_ratio, bank_yoy_basis_point_change,
    segment_weighted_npa_ratio, segment_yoy_basis_point_change.
    """
    # Stored first, the series has a known size: Spark broadcasts it if it is small.
    seg = materialize(_segment_changes(panel).withColumnsRenamed({YEAR: "_y", SEG: "_t"}), "segment-series")
    # A NULL segment (possible when segments come from subtotal lines) is a group too.
    same = (F.col(YEAR) == F.col("_y")) & F.col(SEG).eqNullSafe(F.col("_t"))
    kept = _ratio_history(panel, tie_break).join(seg, same, "left_semi")
    lagged = previous_in_order(kept, [RATIO], tie_break=tie_break)
    return lagged.join(seg, same).select(
        YEAR,
        SEG,
        BANK,
        rnd(RATIO).alias("bank_npa_ratio"),
        rnd(F.col(RATIO) - F.col("previous_npa_ratio")).alias("bank_yoy_basis_point_change"),
        rnd("w").alias("segment_weighted_npa_ratio"),
        rnd("w_change").alias("segment_yoy_basis_point_change"),
    )


def _weighted_vs_simple_unrounded(panel: DataFrame) -> DataFrame:
    s = segment_series(panel)
    return s.select(YEAR, SEG, F.col("simple_mean"), F.col("w"), (F.col("w") - F.col("simple_mean")).alias("skew"))


def weighted_vs_simple(panel: DataFrame) -> DataFrame:
    """Loan-weighted ratio against the plain mean ratio per segment and year.

    Only complete rows count, for the mean as well. ``variance_skew`` is
    weighted minus simple: negative means larger lenders have lower ratios.

    Columns: year, bank_type, simple_average_npa_ratio, asset_weighted_npa_ratio, variance_skew.
    """
    s = _weighted_vs_simple_unrounded(panel)
    return s.select(
        YEAR,
        SEG,
        rnd("simple_mean").alias("simple_average_npa_ratio"),
        rnd("w").alias("asset_weighted_npa_ratio"),
        rnd("skew").alias("variance_skew"),
    )


def growth_divergence(panel: DataFrame, min_span: int = 2) -> DataFrame:
    """NPA growth against loan growth from each bank's first to its last year.

    Boundary amounts are the maxima of each amount in the boundary year, even
    when they are NULL. Banks need positive start amounts and a span of at
    least ``min_span`` years. Divergence is NPA growth minus loan growth as a
    fraction (4 places); growth columns are percentages.

    Columns: banks, bank_type, total_years, total_advances_growth_pct,
    total_npa_growth_pct, credit_risk_divergence_vector.
    """
    # In a struct, the year decides first and then the amount, a NULL being the least. One
    # aggregate thus finds a boundary year and its maxima, with a single shuffle.
    start, end = -F.col(YEAR).cast("bigint"), F.col(YEAR)

    def greatest(year: Column, c: str) -> Column:
        return F.max(F.struct(year.alias("y"), F.col(c).alias("v")))

    per_bank = (
        panel.where(F.col(YEAR).isNotNull())
        .groupBy(BANK)
        .agg(greatest(start, NPA).alias("sn"), greatest(start, ADV).alias("sa"), greatest(end, NPA).alias("en"), greatest(end, ADV).alias("ea"), greatest(end, SEG).alias("et"))
        .select(
            BANK,
            (-F.col("sn.y")).alias("start"),
            F.col("en.y").alias("end"),
            F.struct(F.col("sn.v").alias("n"), F.col("sa.v").alias("a")).alias("s"),
            F.struct(F.col("en.v").alias("n"), F.col("ea.v").alias("a"), F.col("et.v").alias("t")).alias("e"),
        )
    )
    kept = per_bank.where((F.col("s.a") > 0) & (F.col("s.n") > 0) & ((F.col("end") - F.col("start")) >= min_span))
    adv_growth = (F.col("e.a") - F.col("s.a")) / F.col("s.a")
    npa_growth = (F.col("e.n") - F.col("s.n")) / F.col("s.n")
    return kept.select(
        BANK,
        F.col("e.t").alias(SEG),
        (F.col("end") - F.col("start")).cast("int").alias("total_years"),
        rnd(adv_growth * 100).alias("total_advances_growth_pct"),
        rnd(npa_growth * 100).alias("total_npa_growth_pct"),
        rnd(npa_growth - adv_growth, 4).alias("credit_risk_divergence_vector"),
    )


def _ratio_extremes(panel: DataFrame) -> DataFrame:
    rows = panel.where(F.col(YEAR).isNotNull() & F.col(RATIO).isNotNull())
    return rows.groupBy(YEAR, SEG).agg(F.min(RATIO).alias("lo"), F.max(RATIO).alias("hi"), F.count(F.lit(1)).alias("n"))


def _join_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join where NULL keys match each other (a NULL segment is a group)."""
    r = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])


# Bins per group for the exact median, and the accuracy of the split points.
MEDIAN_BINS = 32
MEDIAN_SPLIT_ACCURACY = 1000


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, bins: int = MEDIAN_BINS, accuracy: int = MEDIAN_SPLIT_ACCURACY
) -> DataFrame:
    """Exact median of ``value`` per ``keys`` group, NULLs skipped.

    No task ranks a whole group:

    1. each distinct value is counted once per group (map-side combined);
    2. approximate quantiles of a group's distinct values give ``bins - 1``
       split points (a mergeable sketch, also combined on the map side), and
       each distinct value falls in the bin of the split points below it;
    3. per-bin counts and their running totals (at most ``bins`` rows per
       group) locate the one or two bins that hold the middle ranks;
    4. only the distinct values of those bins are ranked, by a window over
       (group, bin); with the sketch's rank error of 1/``accuracy`` a bin holds
       at most about 1/``bins`` + 2/``accuracy`` of its group's distinct values.

    The middle value is returned for an odd count, the mean of the two middle
    values for an even one; the split points only choose where to look, so the
    result is exact.

    Columns: keys..., median, n, lo (minimum), hi (maximum).
    """
    keys = list(keys)
    if bins < 1:
        raise ValueError("bins must be positive")
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    if bins > 1:
        fractions = [i / bins for i in range(1, bins)]
        splits = counts.groupBy(*keys).agg(F.percentile_approx(value, fractions, accuracy).alias("_splits"))
        binned = _join_on(counts, splits, keys).select(
            *keys, value, "_c", F.size(F.filter("_splits", lambda p: p < F.col(value))).alias("_bin")
        )
    else:
        binned = counts.withColumn("_bin", F.lit(0))
    per_bin = binned.groupBy(*keys, "_bin").agg(
        F.sum("_c").alias("_bc"), F.min(value).alias("_blo"), F.max(value).alias("_bhi")
    )
    group = Window.partitionBy(*keys)
    prior = group.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    per_bin = per_bin.withColumns(
        {
            "_before": F.coalesce(F.sum("_bc").over(prior), F.lit(0)),
            "n": F.sum("_bc").over(group),
            "lo": F.min("_blo").over(group),
            "hi": F.max("_bhi").over(group),
        }
    ).withColumns({"_k1": F.floor((F.col("n") + 1) / 2), "_k2": F.floor(F.col("n") / 2) + 1})

    def holds(k: str) -> Column:
        return (F.col("_before") < F.col(k)) & (F.col(k) <= F.col("_before") + F.col("_bc"))

    targets = per_bin.where(holds("_k1") | holds("_k2")).select(*keys, "_bin", "_before", "_k1", "_k2", "n", "lo", "hi")
    ranked = _join_on(binned, targets, [*keys, "_bin"])
    w = Window.partitionBy(*keys, "_bin").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranked.withColumn("_cum", F.col("_before") + F.sum("_c").over(w))
    start = F.col("_cum") - F.col("_c")
    hit1 = (start < F.col("_k1")) & (F.col("_k1") <= F.col("_cum"))
    hit2 = (start < F.col("_k2")) & (F.col("_k2") <= F.col("_cum"))
    out = ranked.groupBy(*keys).agg(
        F.max(F.when(hit1, F.col(value))).alias("_v1"),
        F.max(F.when(hit2, F.col(value))).alias("_v2"),
        F.max("n").alias("n"),
        F.max("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    return out.select(*keys, ((F.col("_v1") + F.col("_v2")) / 2).alias("median"), "n", "lo", "hi")


def dispersion(panel: DataFrame) -> DataFrame:
    """Minimum, exact median, maximum and spread of bank ratios per segment and year.

    Columns: year, bank_type, floor_minimum, median_npa_ratio, ceiling_maximum, inter_bank_spread.
    """
    rows = panel.where(F.col(YEAR).isNotNull() & F.col(RATIO).isNotNull())
    j = exact_median(rows, [YEAR, SEG], RATIO)
    return j.select(
        YEAR,
        SEG,
        rnd("lo").alias("floor_minimum"),
        rnd("median").alias("median_npa_ratio"),
        rnd("hi").alias("ceiling_maximum"),
        rnd(F.col("hi") - F.col("lo")).alias("inter_bank_spread"),
    )


def dispersion_approx(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Dispersion with an approximate median, for groups too large for an exact one.

    The median is ``percentile_approx`` (rank error at most n / accuracy); groups
    of one or two ratios get the exact median from their minimum and maximum.

    Columns: year, bank_type, floor_minimum, approx_median_npa_ratio, ceiling_maximum, inter_bank_spread.
    """
    rows = panel.where(F.col(YEAR).isNotNull() & F.col(RATIO).isNotNull())
    g = rows.groupBy(YEAR, SEG).agg(
        F.min(RATIO).alias("lo"),
        F.max(RATIO).alias("hi"),
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(RATIO, 0.5, accuracy).alias("approx"),
    )
    med = F.when(F.col("n") <= 2, (F.col("lo") + F.col("hi")) / 2).otherwise(F.col("approx"))
    return g.select(
        YEAR,
        SEG,
        rnd("lo").alias("floor_minimum"),
        rnd(med).alias("approx_median_npa_ratio"),
        rnd("hi").alias("ceiling_maximum"),
        rnd(F.col("hi") - F.col("lo")).alias("inter_bank_spread"),
    )


def _top_rows(panel: DataFrame, n: int, tie_break: Sequence[str]) -> DataFrame:
    rows = panel.where(F.col(YEAR).isNotNull())
    order = [F.col(NPA).desc_nulls_last(), F.col(BANK).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tie_break]
    w = Window.partitionBy(YEAR).orderBy(*order)
    return rows.withColumn("risk_rank", F.row_number().over(w)).where(F.col("risk_rank") <= n)


def system_totals(panel: DataFrame) -> DataFrame:
    """Per non-NULL year: sums of NPAs and advances (NULLs skipped) and row counts."""
    return (
        panel.where(F.col(YEAR).isNotNull())
        .groupBy(YEAR)
        .agg(
            F.sum(NPA).alias("system_gross_npas"),
            F.sum(ADV).alias("system_gross_advances"),
            F.count(F.lit(1)).alias("rows"),
            F.count(NPA).alias("npa_rows"),
        )
    )


def top_n_concentration(panel: DataFrame, n: int = 5, tie_break: Sequence[str] = (SEG, ADV, RATIO)) -> DataFrame:
    """The ``n`` largest NPA holders per year with their own and cumulative share
    of the year's system NPAs (percent).

    Ranking is by gross_npas descending with NULLs last, then banks and
    ``tie_break`` ascending. NULL amounts add nothing to the cumulative share.

    Columns: year, risk_rank, banks, bank_type, gross_npas,
    individual_share_of_system_npa, cumulative_top_n_concentration_pct.
    """
    top = _top_rows(panel, n, tie_break)
    running = Window.partitionBy(YEAR).orderBy("risk_rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    top = top.withColumn("_cum", F.coalesce(F.sum(NPA).over(running), F.lit(0.0)))
    totals = system_totals(panel).select(YEAR, F.col("system_gross_npas").alias("_total"))
    j = top.join(totals, YEAR, "inner")
    return j.select(
        YEAR,
        F.col("risk_rank").cast("int").alias("risk_rank"),
        BANK,
        SEG,
        NPA,
        rnd(F.try_divide(F.col(NPA), F.col("_total")) * 100).alias("individual_share_of_system_npa"),
        rnd(F.try_divide(F.col("_cum"), F.col("_total")) * 100).alias("cumulative_top_n_concentration_pct"),
    )


def npa_majority_holders(panel: DataFrame, share: float = 0.5, tie_break: Sequence[str] = (SEG, ADV, RATIO)) -> DataFrame:
    """Per year, the fewest largest NPA holders that together hold ``share`` of the system's NPAs.

    Ranks, totals and ties are those of ``top_n_concentration``, without an end to
    the ranks. A sum that falls short by a billionth of the total counts as reaching
    the share. Years without a positive total give no rows.

    No task ranks a whole year: rows are cut into slices of the full order, and the sums
    of the slices before tell where each one starts. Slices past the share aren't ranked.

    Columns: as top_n_concentration.
    """
    order = [F.col(NPA).desc_nulls_last(), F.col(BANK).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tie_break]
    # The row's own number keeps equal rows apart, so that many copies don't form one slice.
    rows = panel.where(F.col(YEAR).isNotNull()).withColumn("_row", F.monotonically_increasing_id())
    order.append(F.col("_row").asc())
    rows = materialize(rows.repartitionByRange(F.col(YEAR).asc(), *order).withColumn("_slice", F.spark_partition_id()), "ranked-slices")
    slices = rows.groupBy(YEAR, "_slice").agg(F.count("*").alias("_n"), F.coalesce(F.sum(NPA), F.lit(0.0)).alias("_sum"))
    year = Window.partitionBy(YEAR)
    before = year.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumns(
        {
            "_rank_before": F.coalesce(F.sum("_n").over(before), F.lit(0)),
            "_sum_before": F.coalesce(F.sum("_sum").over(before), F.lit(0.0)),
            "_total": F.sum("_sum").over(year),
        }
    ).drop("_n", "_sum")
    unreached = F.col("_sum_before") < (share - 1e-9) * F.col("_total")
    slices = materialize(slices.where((F.col("_total") > 0) & unreached), "slice-sums")
    ranked = rows.join(slices, [YEAR, "_slice"])
    w = Window.partitionBy(YEAR, "_slice").orderBy(*order)
    held = F.coalesce(F.sum(NPA).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0.0))
    ranked = ranked.withColumns({"_rank": F.row_number().over(w) + F.col("_rank_before"), "_held": held + F.col("_sum_before")})
    ranked = ranked.withColumn("_sum_before", F.col("_held") - F.coalesce(F.col(NPA), F.lit(0.0)))
    return ranked.where(unreached).select(
        YEAR,
        F.col("_rank").cast("int").alias("risk_rank"),
        BANK,
        SEG,
        NPA,
        rnd(F.col(NPA) / F.col("_total") * 100).alias("individual_share_of_system_npa"),
        rnd(F.col("_held") / F.col("_total") * 100).alias("cumulative_top_n_concentration_pct"),
    )


def _latest_type() -> Column:
    # The segment in the bank's latest year; the greatest label if several.
    return F.max_by(F.col(SEG), F.struct(F.col(YEAR), F.col(SEG)))


def _variance(value: str) -> Column:
    # Partial results of equal values merge to a variance slightly above 0.
    return F.when(F.min(value) == F.max(value), F.lit(0.0)).otherwise(F.var_pop(value))


def volatility(panel: DataFrame, min_periods: int = 3, sigma_mode: str = "sqrt") -> DataFrame:
    """Coefficient of variation of each bank's reported ratios.

    Rows with a non-NULL ratio count, NULL years included and duplicates each
    time. Variance is the population variance; CV = sigma / mean, NULL when the
    variance is 0. Banks need ``min_periods`` rows and a positive mean.
    ``sigma_mode="log10"`` takes sigma as exp(0.5 * log10(variance)).

    Columns: banks, bank_type, reporting_years, historical_mean_npa, npa_variance,
    coefficient_of_variation.
    """
    g = (
        panel.where(F.col(RATIO).isNotNull())
        .groupBy(BANK)
        .agg(
            _latest_type().alias(SEG),
            F.count(F.lit(1)).alias("reporting_years"),
            F.avg(RATIO).alias("m"),
            _variance(RATIO).alias("v"),
        )
        .where((F.col("reporting_years") >= min_periods) & (F.col("m") > 0))
    )
    return g.select(
        BANK,
        SEG,
        "reporting_years",
        rnd("m").alias("historical_mean_npa"),
        rnd("v", 4).alias("npa_variance"),
        rnd(sigma(F.col("v"), sigma_mode) / F.col("m"), 4).alias("coefficient_of_variation"),
    )


def ratio_deltas(panel: DataFrame, tie_break: Sequence[str] = PANEL_TIE_BREAK, extra: Sequence[str] = ()) -> DataFrame:
    """Every row with its bank's previous ratio and the change (unrounded).

    Rows are ordered per bank by year (NULL first) then ``tie_break``.
    ``extra`` columns are lagged from the same previous row.

    Columns: year, bank_type, banks, npa_ratio, previous_npa_ratio, delta, plus
    the input's other columns and ``previous_<extra>``.
    """
    lagged = previous_in_order(panel, [RATIO, *extra], tie_break=tie_break)
    return lagged.withColumn("delta", F.col(RATIO) - F.col("previous_npa_ratio"))


def _delta_moments(deltas: DataFrame) -> DataFrame:
    d = deltas.where(F.col("delta").isNotNull())
    return d.agg(F.count(F.lit(1)).alias("delta_count"), F.avg("delta").alias("mean_delta"), _variance("delta").alias("variance_delta"))


def delta_stats(panel: DataFrame, tie_break: Sequence[str] = PANEL_TIE_BREAK) -> DataFrame:
    """One row: count, mean and population variance of all non-NULL deltas, and
    both sigma readings (NULL unless the variance is positive), 4 places.

    Columns: delta_count, mean_delta, variance_delta, sigma_sqrt, sigma_log10.
    """
    return summarize_deltas(ratio_deltas(panel, tie_break))


def summarize_deltas(deltas: DataFrame) -> DataFrame:
    """``delta_stats`` from a table of ``ratio_deltas`` rows (one global aggregate)."""
    return summarize_moments(_delta_moments(deltas))


def summarize_moments(moments: DataFrame) -> DataFrame:
    """``delta_stats`` from one row of delta_count, mean_delta and variance_delta."""
    return moments.select(
        "delta_count",
        rnd("mean_delta", 4).alias("mean_delta"),
        rnd("variance_delta", 4).alias("variance_delta"),
        rnd(sigma(F.col("variance_delta"), "sqrt"), 4).alias("sigma_sqrt"),
        rnd(sigma(F.col("variance_delta"), "log10"), 4).alias("sigma_log10"),
    )


def scored_deltas(
    panel: DataFrame, sigma_mode: str = "sqrt", tie_break: Sequence[str] = PANEL_TIE_BREAK, extra: Sequence[str] = ()
) -> DataFrame:
    """``ratio_deltas`` plus ``z`` against the mean and sigma of all deltas.

    The statistics are one scalar subquery: Spark computes them once and
    inlines the values, so no join is needed.
    """
    return score_deltas(ratio_deltas(panel, tie_break, extra), sigma_mode)


def score_deltas(deltas: DataFrame, sigma_mode: str = "sqrt", moments: DataFrame | None = None) -> DataFrame:
    """Add ``z`` to a table of ``ratio_deltas`` rows, against all of its deltas or the given ``moments``."""
    stats = (_delta_moments(deltas) if moments is None else moments).select(F.struct("mean_delta", "variance_delta").alias("s")).scalar()
    sd = sigma(stats.getField("variance_delta"), sigma_mode)
    return deltas.withColumn("z", (F.col("delta") - stats.getField("mean_delta")) / sd)


def zscore_anomalies(
    panel: DataFrame, threshold: float = 1.96, sigma_mode: str = "sqrt", tie_break: Sequence[str] = PANEL_TIE_BREAK
) -> DataFrame:
    """Rows whose rise in ratio is an outlier against all banks' changes.

    A row is flagged when its z, rounded to 2 places, is at least
    ``threshold`` (one-sided). Nothing is flagged when sigma is NULL.

    Columns: year, bank_type, banks, current_npa_ratio, anomalous_jump_basis_points,
    statistical_z_score.
    """
    return anomalies_from_deltas(ratio_deltas(_ratio_history(panel, tie_break), tie_break), threshold, sigma_mode)


def anomalies_from_deltas(
    deltas: DataFrame, threshold: float = 1.96, sigma_mode: str = "sqrt", moments: DataFrame | None = None
) -> DataFrame:
    """``zscore_anomalies`` from a table of ``ratio_deltas`` rows.

    ``moments`` (mean_delta, variance_delta) are those of all deltas, where the table holds only some.
    """
    s = score_deltas(deltas, sigma_mode, moments)
    return _anomaly_columns(s.where(rnd("z") >= threshold))


def _anomaly_columns(s: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    return s.select(
        YEAR,
        SEG,
        BANK,
        rnd(RATIO).alias("current_npa_ratio"),
        rnd("delta").alias("anomalous_jump_basis_points"),
        rnd("z").alias("statistical_z_score"),
        *extra,
    )


def explain_anomalies(panel: DataFrame, threshold: float = 1.96, tie_break: Sequence[str] = PANEL_TIE_BREAK) -> DataFrame:
    """``zscore_anomalies`` rows with the previous and current amounts that
    separate a shrinking loan book from new bad loans (amounts unrounded).

    Columns: as zscore_anomalies, then previous_gross_npas, gross_npas,
    previous_gross_advances, gross_advances.
    """
    s = scored_deltas(panel, "sqrt", tie_break, extra=[NPA, ADV])
    return _anomaly_columns(
        s.where(rnd("z") >= threshold),
        [F.col("previous_gross_npas"), F.col(NPA), F.col("previous_gross_advances"), F.col(ADV)],
    )


def spike_explanations(panel: DataFrame, factor: float = 2.0, tie_break: Sequence[str] = PANEL_TIE_BREAK) -> DataFrame:
    """Rows whose ratio is at least ``factor`` times the previous row's, with the
    percentage change of advances and of NPAs behind the jump.

    Columns: year, bank_type, banks, previous_npa_ratio, npa_ratio,
    advances_change_pct, npa_change_pct.
    """
    d = ratio_deltas(panel, tie_break, extra=[NPA, ADV])
    spikes = d.where(
        F.col(RATIO).isNotNull()
        & F.col("previous_npa_ratio").isNotNull()
        & (F.col("previous_npa_ratio") > 0)
        & (F.col(RATIO) >= F.lit(factor) * F.col("previous_npa_ratio"))
    )

    def change(cur: str, prev: str) -> Column:
        return rnd(F.try_divide(F.col(cur) - F.col(prev), F.col(prev)) * 100)

    return spikes.select(
        YEAR,
        SEG,
        BANK,
        "previous_npa_ratio",
        RATIO,
        change(ADV, "previous_gross_advances").alias("advances_change_pct"),
        change(NPA, "previous_gross_npas").alias("npa_change_pct"),
    )


def system_npa_totals(panel: DataFrame) -> DataFrame:
    """System-wide NPAs and advances per year with the row counts behind them.

    Columns: year, system_gross_npas, system_gross_advances, rows, npa_rows.
    """
    return system_totals(panel)


def share_vs_exposure(panel: DataFrame) -> DataFrame:
    """Each row's share of its year's system NPAs beside its share of system lending.

    Columns: year, bank_type, banks, npa_share_pct, advances_share_pct.
    """
    totals = materialize(system_totals(panel).select(YEAR, "system_gross_npas", "system_gross_advances"), "system-totals")
    j = panel.where(F.col(YEAR).isNotNull()).join(totals, YEAR, "inner")
    return j.select(
        YEAR,
        SEG,
        BANK,
        rnd(F.try_divide(F.col(NPA), F.col("system_gross_npas")) * 100).alias("npa_share_pct"),
        rnd(F.try_divide(F.col(ADV), F.col("system_gross_advances")) * 100).alias("advances_share_pct"),
    )


def bank_timeline(panel: DataFrame) -> DataFrame:
    """Each bank's first and last year, span, years reported and years missing.

    Columns: banks, bank_type, first_year, last_year, span_years, distinct_years,
    rows, missing_years.
    """
    per_year = (
        panel.where(F.col(YEAR).isNotNull())
        .groupBy(BANK, YEAR)
        .agg(F.count(F.lit(1)).alias("c"), F.max(SEG).alias("t"))
    )
    g = per_year.groupBy(BANK).agg(
        F.min(YEAR).alias("first_year"),
        F.max(YEAR).alias("last_year"),
        F.count(F.lit(1)).alias("distinct_years"),
        F.sum("c").alias("rows"),
        F.max_by("t", F.col(YEAR)).alias(SEG),
    )
    span = (F.col("last_year") - F.col("first_year")).cast("int")
    return g.select(
        BANK,
        SEG,
        F.col("first_year").cast("int"),
        F.col("last_year").cast("int"),
        span.alias("span_years"),
        F.col("distinct_years").cast("bigint"),
        F.col("rows").cast("bigint"),
        (span.cast("bigint") + 1 - F.col("distinct_years")).alias("missing_years"),
    )


def bank_counts(panel: DataFrame) -> DataFrame:
    """Distinct banks, rows, and banks with a reported NPA amount per segment and year.

    Columns: year, bank_type, distinct_banks, rows, reporting_banks.
    """
    per_bank = (
        panel.where(F.col(YEAR).isNotNull())
        .groupBy(YEAR, SEG, BANK)
        .agg(F.count(F.lit(1)).alias("c"), F.max(F.col(NPA).isNotNull().cast("int")).alias("r"))
    )
    return per_bank.groupBy(YEAR, SEG).agg(
        F.count(F.lit(1)).alias("distinct_banks"),
        F.sum("c").cast("bigint").alias("rows"),
        F.sum("r").cast("bigint").alias("reporting_banks"),
    )


def bank_counts_approx(panel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct banks (HyperLogLog++, relative error ``rsd``) and exact rows
    per segment and year.

    Columns: year, bank_type, estimated_banks, rows.
    """
    return (
        panel.where(F.col(YEAR).isNotNull())
        .groupBy(YEAR, SEG)
        .agg(F.approx_count_distinct(BANK, rsd).cast("double").alias("estimated_banks"), F.count(F.lit(1)).alias("rows"))
    )


def segment_drivers(panel: DataFrame) -> DataFrame:
    """How far each bank alone moves its segment's weighted NPA ratio in a year.

    ``bank_effect`` is the segment's ratio less the ratio of its other banks, in
    percentage points; above 0, the bank raises it. It is NULL where the other
    banks have no rows or no advances. All of a bank's complete rows count.

    Columns: year, bank_type, banks, segment_npa_ratio, ratio_without_bank,
    bank_effect (4 places).
    """
    complete = panel.where(F.col(YEAR).isNotNull() & F.col(NPA).isNotNull() & F.col(ADV).isNotNull())
    lends = F.sum((F.col(ADV) != 0).cast("long"))
    banks = complete.groupBy(YEAR, SEG, BANK).agg(F.sum(NPA).alias("n"), F.sum(ADV).alias("a"), lends.alias("k"))
    banks = materialize(banks, "bank-sums")
    # A segment's sums are few; stored, they are broadcast if they are small.
    sums = banks.groupBy(F.col(YEAR).alias("_y"), F.col(SEG).alias("_t"))
    segments = materialize(sums.agg(F.sum("n").alias("all_n"), F.sum("a").alias("all_a"), F.sum("k").alias("all_k")), "segment-sums")
    ratio = F.try_divide("all_n", "all_a") * 100
    # Counting rows with advances tells "none left" from what floating point leaves over.
    others = F.when(F.col("all_k") > F.col("k"), F.try_divide(F.col("all_n") - F.col("n"), F.col("all_a") - F.col("a")) * 100)
    return banks.join(segments, (F.col(YEAR) == F.col("_y")) & F.col(SEG).eqNullSafe(F.col("_t"))).select(
        YEAR,
        SEG,
        BANK,
        rnd(ratio, 4).alias("segment_npa_ratio"),
        rnd(others, 4).alias("ratio_without_bank"),
        rnd(ratio - others, 4).alias("bank_effect"),
    )


def bank_watchlist(panel: DataFrame, tie_break: Sequence[str] = PANEL_TIE_BREAK) -> DataFrame:
    """Banks with an anomalous jump, a place among a year's five largest holders of
    bad loans, or bad loans that outgrew their lending, and all these findings.

    Columns: banks, bank_type, anomaly_count, latest_anomaly_year, top_five_years,
    credit_risk_divergence_vector, coefficient_of_variation.
    """
    jumps = zscore_anomalies(panel, tie_break=tie_break).groupBy(BANK)
    jumps = jumps.agg(F.count(F.lit(1)).alias("anomaly_count"), F.max(YEAR).alias("latest_anomaly_year"))
    top = top_n_concentration(panel, tie_break=tie_break).groupBy(BANK).agg(F.count_distinct(YEAR).alias("top_five_years"))
    growth = growth_divergence(panel).select(BANK, "credit_risk_divergence_vector")
    findings = jumps.join(top, BANK, "full").join(growth, BANK, "full")
    listed = findings.where("anomaly_count > 0 OR top_five_years > 0 OR credit_risk_divergence_vector > 0")
    segments = panel.groupBy(BANK).agg(F.max(SEG).alias(SEG))
    spread = volatility(panel).select(BANK, "coefficient_of_variation")
    return listed.join(segments, BANK).join(spread, BANK, "left").select(
        BANK,
        SEG,
        F.coalesce("anomaly_count", F.lit(0)).cast("bigint").alias("anomaly_count"),
        "latest_anomaly_year",
        F.coalesce("top_five_years", F.lit(0)).cast("bigint").alias("top_five_years"),
        "credit_risk_divergence_vector",
        "coefficient_of_variation",
    )
