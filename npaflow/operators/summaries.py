"""Per-segment and per-year summaries built on the metrics.

These answer the follow-up questions a risk team asks of the metrics: is the
weighted-minus-simple gap persistently negative, when did a segment peak, how
far has the spread between banks compressed, and how concentrated are NPAs in
the largest holders over time. Each reads the small per-(year, segment)
series, so after the first aggregate the data is tiny; ties in an extreme go
to the earliest year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from npaflow.functions.rounding import round_half_away as rnd
from npaflow.operators.metrics import (
    SEG,
    YEAR,
    _ratio_extremes,
    _top_rows,
    _weighted_vs_simple_unrounded,
    segment_series,
    system_totals,
)


def _earliest_of_max(value: str):
    # Year of the greatest value, the earliest year on ties.
    return F.max_by(F.col(YEAR), F.struct(F.col(value), -F.col(YEAR)))


def _earliest_of_min(value: str):
    # Year of the smallest value, the earliest year on ties.
    return F.min_by(F.col(YEAR), F.struct(F.col(value), F.col(YEAR)))


def skew_summary(panel: DataFrame) -> DataFrame:
    """Per segment: years covered, mean weighted-minus-simple gap, its lowest value
    and year, and the number of years with a negative gap.

    Columns: bank_type, years_covered, mean_variance_skew, min_variance_skew,
    min_skew_year, negative_skew_years.
    """
    s = _weighted_vs_simple_unrounded(panel).where(F.col("skew").isNotNull())
    g = s.groupBy(SEG).agg(
        F.count(F.lit(1)).alias("years_covered"),
        F.avg("skew").alias("m"),
        F.min("skew").alias("lo"),
        _earliest_of_min("skew").alias("min_skew_year"),
        F.count_if(F.col("skew") < 0).alias("negative_skew_years"),
    )
    return g.select(
        SEG,
        "years_covered",
        rnd("m").alias("mean_variance_skew"),
        rnd("lo").alias("min_variance_skew"),
        F.col("min_skew_year").cast("int"),
        F.col("negative_skew_years").cast("bigint"),
    )


def trend_extremes(panel: DataFrame) -> DataFrame:
    """Per segment: peak weighted ratio and year, the lowest value before the peak
    and its year (NULL if the peak is the first year), and the latest value.

    Columns: bank_type, peak_year, peak_weighted_npa_ratio, trough_year_before_peak,
    trough_weighted_npa_ratio, latest_year, latest_weighted_npa_ratio.
    """
    s = segment_series(panel).select(YEAR, SEG, "w").where(F.col("w").isNotNull())
    peaks = s.groupBy(SEG).agg(
        _earliest_of_max("w").alias("peak_year"),
        F.max("w").alias("peak"),
        F.max(YEAR).alias("latest_year"),
        F.max_by("w", F.col(YEAR)).alias("latest"),
    )
    p = peaks.select(F.col(SEG).alias("_t"), "peak_year")
    before = (
        s.join(p, s[SEG].eqNullSafe(p["_t"]), "inner")
        .drop("_t")
        .where(F.col(YEAR) < F.col("peak_year"))
        .groupBy(SEG)
        .agg(_earliest_of_min("w").alias("trough_year"), F.min("w").alias("trough"))
    )
    b = before.withColumnRenamed(SEG, "_t")
    j = peaks.join(b, peaks[SEG].eqNullSafe(b["_t"]), "left").drop("_t")
    return j.select(
        SEG,
        F.col("peak_year").cast("int"),
        rnd("peak").alias("peak_weighted_npa_ratio"),
        F.col("trough_year").cast("int").alias("trough_year_before_peak"),
        rnd("trough").alias("trough_weighted_npa_ratio"),
        F.col("latest_year").cast("int"),
        rnd("latest").alias("latest_weighted_npa_ratio"),
    )


def spread_trend(panel: DataFrame) -> DataFrame:
    """Per segment: widest spread between banks' ratios and its year, the latest
    spread, and the compression between them.

    Columns: bank_type, widest_year, widest_spread, latest_year, latest_spread, spread_compression.
    """
    s = _ratio_extremes(panel).withColumn("spread", F.col("hi") - F.col("lo"))
    g = s.groupBy(SEG).agg(
        _earliest_of_max("spread").alias("widest_year"),
        F.max("spread").alias("widest"),
        F.max(YEAR).alias("latest_year"),
        F.max_by("spread", F.col(YEAR)).alias("latest"),
    )
    return g.select(
        SEG,
        F.col("widest_year").cast("int"),
        rnd("widest").alias("widest_spread"),
        F.col("latest_year").cast("int"),
        rnd("latest").alias("latest_spread"),
        rnd(F.col("widest") - F.col("latest")).alias("spread_compression"),
    )


def concentration_trend(panel: DataFrame, n: int = 5) -> DataFrame:
    """Per year: combined share of system NPAs held by the top ``n``, with the peak
    and the low year marked (one each, earliest on ties).

    Columns: year, top_n_share_pct, is_peak, is_low.
    """
    top = _top_rows(panel, n, (SEG, "gross_advances", "npa_ratio"))
    held = top.groupBy(YEAR).agg(F.coalesce(F.sum("gross_npas"), F.lit(0.0)).alias("held"))
    totals = system_totals(panel).select(YEAR, F.col("system_gross_npas").alias("total"))
    shares = held.join(totals, YEAR, "inner").select(
        YEAR, rnd(F.try_divide(F.col("held"), F.col("total")) * 100).alias("top_n_share_pct")
    )
    known = shares.where(F.col("top_n_share_pct").isNotNull())
    marks = known.select(
        F.struct(
            _earliest_of_max("top_n_share_pct").alias("peak"),
            _earliest_of_min("top_n_share_pct").alias("low"),
        ).alias("m")
    )
    m = marks.scalar()
    return shares.select(
        YEAR,
        "top_n_share_pct",
        F.coalesce(F.col(YEAR) == m.getField("peak"), F.lit(False)).alias("is_peak"),
        F.coalesce(F.col(YEAR) == m.getField("low"), F.lit(False)).alias("is_low"),
    )
