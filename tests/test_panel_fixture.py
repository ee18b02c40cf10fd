"""A hand-made panel (invented banks) pinning every metric's contract."""

import pytest

from npaflow.operators import metrics, summaries
from npaflow.schema import PANEL_SCHEMA

PUB, FOR = "PUBLIC SECTOR BANKS", "FOREIGN BANKS"

ROWS = [
    (2020, PUB, "Alpha", 10.0, 1000.0, 1.0),
    (2021, PUB, "Alpha", 24.0, 1200.0, 2.0),
    (2022, PUB, "Alpha", 45.0, 1500.0, 3.0),
    (2023, PUB, "Alpha", 40.0, 2000.0, 2.0),
    (2020, PUB, "Beta", 20.0, 500.0, 4.0),
    (2021, PUB, "Beta", 20.0, 500.0, 4.0),
    (2022, PUB, "Beta", 20.0, 500.0, 4.0),
    (2023, PUB, "Beta", 20.0, 500.0, 4.0),
    (2020, PUB, "Gamma", 2.0, 100.0, 2.0),
    (2022, PUB, "Gamma", 6.0, 200.0, 3.0),
    (2023, PUB, "Gamma", 20.0, 50.0, 40.0),
    (2022, PUB, "Delta", 5.0, 100.0, 5.0),
    (2023, PUB, "Delta", 6.0, 100.0, 6.0),
    (2020, FOR, "Epsilon", 1.0, 100.0, 1.0),
    (2021, FOR, "Epsilon", None, 100.0, None),
    (2022, FOR, "Epsilon", 3.0, 100.0, 3.0),
    (2023, FOR, "Epsilon", None, 80.0, None),
    (2023, FOR, "Zeta", 2.0, 40.0, 5.0),
    (2023, FOR, "Eta", 1.0, 50.0, 2.0),
]


@pytest.fixture(scope="module")
def panel(spark):
    return spark.createDataFrame(ROWS, PANEL_SCHEMA).repartition(3)


def by(rows, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows}


def test_yoy_change(panel):
    rows = metrics.yoy_change(panel).collect()
    assert len(rows) == 18
    r = by(rows, "banks", "year")
    assert ("Epsilon", 2021) not in r
    assert r[("Epsilon", 2022)]["bank_yoy_basis_point_change"] == 2.0
    g = r[("Gamma", 2022)]
    assert (g["bank_npa_ratio"], g["bank_yoy_basis_point_change"]) == (3.0, 1.0)
    assert (g["segment_weighted_npa_ratio"], g["segment_yoy_basis_point_change"]) == (3.3, 0.72)
    assert r[("Alpha", 2020)]["bank_yoy_basis_point_change"] is None


def test_weighted_vs_simple(panel):
    r = by(metrics.weighted_vs_simple(panel).collect(), "bank_type", "year")
    assert len(r) == 7 and (FOR, 2021) not in r
    cols = ("simple_average_npa_ratio", "asset_weighted_npa_ratio", "variance_skew")
    assert tuple(r[(PUB, 2020)][c] for c in cols) == (2.33, 2.0, -0.33)
    assert tuple(r[(PUB, 2023)][c] for c in cols) == (13.0, 3.25, -9.75)
    assert tuple(r[(FOR, 2023)][c] for c in cols) == (3.5, 3.33, -0.17)


def test_growth_divergence(panel):
    r = by(metrics.growth_divergence(panel).collect(), "banks")
    cols = ("total_advances_growth_pct", "total_npa_growth_pct", "credit_risk_divergence_vector")
    assert set(r) == {"Alpha", "Beta", "Gamma", "Epsilon"}
    assert tuple(r["Gamma"][c] for c in cols) == (-50.0, 900.0, 9.5)
    assert tuple(r["Alpha"][c] for c in cols) == (100.0, 300.0, 2.0)
    assert tuple(r["Beta"][c] for c in cols) == (0.0, 0.0, 0.0)
    assert tuple(r["Epsilon"][c] for c in cols) == (-20.0, None, None)
    assert r["Gamma"]["total_years"] == 3


def test_dispersion(panel):
    r = by(metrics.dispersion(panel).collect(), "bank_type", "year")
    cols = ("floor_minimum", "median_npa_ratio", "ceiling_maximum", "inter_bank_spread")
    assert len(r) == 7
    assert tuple(r[(PUB, 2020)][c] for c in cols) == (1.0, 2.0, 4.0, 3.0)
    assert tuple(r[(PUB, 2023)][c] for c in cols) == (2.0, 5.0, 40.0, 38.0)
    assert tuple(r[(FOR, 2020)][c] for c in cols) == (1.0, 1.0, 1.0, 0.0)


def test_top_n_concentration(panel):
    rows = metrics.top_n_concentration(panel).collect()
    assert len(rows) == 17
    y23 = [(r["banks"], r["cumulative_top_n_concentration_pct"]) for r in sorted(
        (r for r in rows if r["year"] == 2023), key=lambda r: r["risk_rank"])]
    assert y23 == [("Alpha", 44.94), ("Beta", 67.42), ("Gamma", 89.89), ("Delta", 96.63), ("Zeta", 98.88)]
    eps = [r for r in rows if r["year"] == 2021 and r["banks"] == "Epsilon"][0]
    assert (eps["risk_rank"], eps["individual_share_of_system_npa"], eps["cumulative_top_n_concentration_pct"]) == (3, None, 100.0)


def test_volatility_both_sigma_readings(panel):
    r = by(metrics.volatility(panel).collect(), "banks")
    assert set(r) == {"Alpha", "Beta", "Gamma"}
    assert (r["Gamma"]["npa_variance"], r["Gamma"]["coefficient_of_variation"]) == (312.6667, 1.1788)
    assert (r["Alpha"]["npa_variance"], r["Alpha"]["coefficient_of_variation"]) == (0.5, 0.3536)
    assert (r["Beta"]["npa_variance"], r["Beta"]["coefficient_of_variation"]) == (0.0, None)
    l10 = by(metrics.volatility(panel, sigma_mode="log10").collect(), "banks")
    assert (l10["Alpha"]["coefficient_of_variation"], l10["Gamma"]["coefficient_of_variation"]) == (0.4301, 0.2321)


def test_zscore_anomalies(panel):
    stats = metrics.delta_stats(panel).first()
    assert (stats["delta_count"], stats["mean_delta"], stats["variance_delta"]) == (9, 4.4444, 132.9136)
    rows = metrics.zscore_anomalies(panel).collect()
    assert [(r["banks"], r["year"], r["anomalous_jump_basis_points"], r["statistical_z_score"]) for r in rows] == [
        ("Gamma", 2023, 37.0, 2.82)]
    l10 = metrics.zscore_anomalies(panel, sigma_mode="log10").collect()
    assert [r["statistical_z_score"] for r in l10 if r["banks"] == "Gamma"] == [11.26]
    ex = metrics.explain_anomalies(panel).first()
    assert (ex["previous_gross_npas"], ex["gross_npas"], ex["previous_gross_advances"], ex["gross_advances"]) == (
        6.0, 20.0, 200.0, 50.0)


def test_summaries(panel):
    skew = by(summaries.skew_summary(panel).collect(), "bank_type")
    assert skew[PUB]["years_covered"] == 4 and skew[PUB]["min_skew_year"] == 2023
    trend = by(summaries.trend_extremes(panel).collect(), "bank_type")
    assert trend[PUB]["latest_year"] == 2023
    spread = by(summaries.spread_trend(panel).collect(), "bank_type")
    assert (spread[PUB]["widest_year"], spread[PUB]["widest_spread"], spread[PUB]["spread_compression"]) == (2023, 38.0, 0.0)
    conc = summaries.concentration_trend(panel).collect()
    assert sum(r["is_peak"] for r in conc) == 1 and sum(r["is_low"] for r in conc) == 1


def test_results_ignore_partitioning(spark, panel):
    one = spark.createDataFrame(ROWS, PANEL_SCHEMA).coalesce(1)
    for f in (metrics.yoy_change, metrics.dispersion, metrics.top_n_concentration, metrics.zscore_anomalies,
              metrics.segment_weighted_ratio, metrics.ratio_deltas):
        assert sorted(f(one).collect()) == sorted(f(panel).collect()), f.__name__
