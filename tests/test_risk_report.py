"""The whole risk report: same rows as single metrics, one commit, other column names, file order."""

import random

import pytest
from pyspark.sql import functions as F

from npaflow.operators import PanelRoles, volatility, zscore_anomalies
from npaflow.operators.metrics import delta_stats
from npaflow.plans import risk_report
from npaflow.plans.ratio_sketches import RatioSketches
from npaflow.plans.sql import REPORT_TIE_BREAK, reference_sql
from npaflow.plans.tables import REPORT_LINES, read_table
from npaflow.schema import PANEL_SCHEMA
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return f"{data_root()}/sf0.001"


def test_outputs_equal_the_single_metrics(spark, folder):
    con = duck(folder)
    rows = risk_report.risk_report_outputs(spark, folder).collect()
    for name in risk_report.RISK_METRICS:
        tie_breaks = {"tie_break": REPORT_TIE_BREAK, "top_tie_break": REPORT_TIE_BREAK}
        want = con.sql(reference_sql(name, panel="clean_report", **tie_breaks))
        got = [r for r in rows if r["metric"] == name]
        assert_same_rows([tuple(r[c] for c in want.columns) for r in got], want.fetchall(), name)
        absent = set(rows[0].asDict()) - {"metric", *want.columns}
        assert all(r[c] is None for r in got for c in absent)


def test_a_run_that_stops_halfway_leaves_the_earlier_tables(spark, folder, scratch, monkeypatch):
    lines = read_table(spark, folder, REPORT_LINES)
    before = {name: df.count() for name, df in risk_report.store_risk_report(lines, scratch).items()}

    def stops(panel, **options):
        raise RuntimeError("lost")

    monkeypatch.setitem(risk_report.RISK_METRICS, "zscore_anomalies", stops)
    with pytest.raises(RuntimeError, match="lost"):
        risk_report.store_risk_report(lines.limit(10), scratch)
    monkeypatch.undo()
    assert {name: df.count() for name, df in risk_report.read_risk_report(spark, scratch).items()} == before
    # The next complete run replaces everything.
    after = risk_report.store_risk_report(lines.where("line_id < 0"), scratch)
    assert {df.count() for df in after.values()} == {0}


def test_other_column_names_and_numbered_entities(spark):
    rng = random.Random(4)
    rows = [(y, rng.choice("AB"), k, rng.choice([None, 1.0, 2.0, 5.0]), 10.0, rng.choice([None, 3.0, 20.0, 50.0])) for k in range(1, 31) for y in range(2000, 2006)]
    numbered = spark.createDataFrame(rows, "period int, kind string, id bigint, late double, lent double, pct double").withColumn("banks", F.lit("other"))
    roles = PanelRoles("period", "kind", "id", "late", "lent", "pct")
    # As text of equal length, the same entities have the same order.
    named = spark.createDataFrame([(y, s, f"{k:03d}", *rest) for y, s, k, *rest in rows], PANEL_SCHEMA)
    plain = risk_report.risk_metrics(named)
    for name, df in risk_report.risk_metrics(numbered, roles).items():
        want = plain[name]
        if "banks" in want.columns:
            assert dict(df.dtypes)["id"] == "bigint"
            want = want.withColumn("banks", F.col("banks").cast("bigint"))
        assert_same_rows(df.collect(), want.collect(), name)


def test_published_files_stand_in_report_order(spark, scratch):
    rng = random.Random(5)
    rows = [(rng.choice([None, 2019, 2020, 2021]), rng.choice("AB"), f"bank {rng.randint(1, 40)}", rng.choice([None, 1.0, 7.5]), 9.0, rng.choice([None, 0.5, 2.0, 90.0])) for _ in range(400)]
    panel = spark.createDataFrame(rows, PANEL_SCHEMA).repartition(5)
    for name, df in risk_report.publish_metrics(panel, scratch).items():
        got = sorted(df.collect(), key=lambda r: r["position"])
        assert [r["position"] for r in got] == list(range(1, len(got) + 1))
        order = risk_report.REPORT_ORDER[name]
        layout = [*order, *(c for c in ("year", "bank_type", "banks", *risk_report.MEASURES) if c in df.columns and c not in order)]
        want = [r.asDict() for r in got]
        for c in reversed(layout):  # sorting by the last key first; None is lowest
            want.sort(key=lambda r: (r[c] is not None, r[c] if r[c] is not None else 0), reverse=order.get(c, False))
        assert [r.asDict() | {"position": 0} for r in got] == [r | {"position": 0} for r in want], name


def test_constant_ratios_have_no_variance(spark):
    # Rows of one bank lie in many partitions, whose partial variances are merged.
    rng = random.Random(6)
    rows = [(2000 + y, "A", f"bank {k}", 1.0, 9.0, ratio) for k in range(300) for ratio in [round(rng.uniform(0, 9), 2)] for y in range(7)]
    panel = spark.createDataFrame(rows, PANEL_SCHEMA).repartition(16)
    assert {(r["npa_variance"], r["coefficient_of_variation"]) for r in volatility(panel).collect()} == {(0.0, None)}
    rising = spark.createDataFrame([(2000 + y, "A", f"bank {k}", 1.0, 9.0, 0.1 * y) for k in range(50) for y in range(2)], PANEL_SCHEMA)
    assert delta_stats(rising.repartition(16)).first()["sigma_sqrt"] is None
    assert zscore_anomalies(rising.repartition(16)).count() == 0


def test_percentiles_of_spans_come_from_stored_sketches(spark, scratch):
    rng = random.Random(7)
    rows = [(rng.choice([None, 2010, 2011, 2012]), rng.choice("AB"), "x", None, None, rng.choice([None, 1.0, round(rng.expovariate(0.1), 3)])) for _ in range(30_000)]
    panel = spark.createDataFrame(rows, PANEL_SCHEMA)
    sketches, spans, percentiles = RatioSketches(spark, scratch), [(2010, 2012), (2011, 2011), (1990, 1999)], [1, 50, 99]
    sketches.add(panel.where("year = 2010"), "first")
    sketches.add(panel.where("year = 2010"), "first")  # again, as after a failure
    sketches.add(panel.where("year > 2010"), "second")
    got = sketches.percentiles(spans, percentiles).collect()
    assert len(got) == 2 * 2 * 3
    for r in got:
        held = sorted(v for y, s, _, _, _, v in rows if y and v is not None and s == r["bank_type"] and r["first_year"] <= y <= r["last_year"])
        rank, slack = -(-r["percentile"] * len(held) // 100), max(1, len(held) // 100)
        assert r["n"] == len(held)
        assert r["npa_ratio"] in held[max(0, rank - 1 - slack) : rank + slack]
