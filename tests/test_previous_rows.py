"""Previous-row values equal a brute-force walk of each entity's sorted rows,
with exact copies, NULL periods and NULL values."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from npaflow.operators.sequence import previous_in_order

SCHEMA = "banks string, year int, bank_type string, npa_ratio double"

ROWS = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    st.sampled_from([None, 2019, 2020, 2022]),
    st.sampled_from(["P", "Q", None]),
    st.sampled_from([None, 0.5, 1.0, 7.25]),
)


def _sort_key(row):
    # NULLs first, then ascending; periods first, then the tie-break columns.
    return tuple((v is not None, v if v is not None else 0) for v in (row[1], row[2], row[3]))


def _brute(rows):
    out = []
    for bank in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == bank), key=_sort_key)
        prev = None
        for r in mine:
            out.append((*r, prev))
            prev = r[3]
    return out


def _norm(rows):
    def n(v):
        return ("nan",) if isinstance(v, float) and math.isnan(v) else (v is None, v if v is not None else 0)

    return sorted(tuple(n(v) for v in r) for r in rows)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    base=st.lists(ROWS, min_size=1, max_size=12),
    copies=st.lists(st.integers(1, 9), min_size=12, max_size=12),
)
def test_matches_brute_force(spark, base, copies):
    rows = [r for r, k in zip(base, copies) for _ in range(k)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = previous_in_order(df, ["npa_ratio"], tie_break=["bank_type", "npa_ratio"])
    assert got.columns == ["banks", "year", "bank_type", "npa_ratio", "previous_npa_ratio"]
    assert _norm([tuple(r) for r in got.collect()]) == _norm(_brute(rows))


def test_many_copies_of_one_row(spark):
    # Every copy comes back, and only the first takes the earlier year's value.
    rows = [("a", 2019, "P", 1.0)] + [("a", 2020, "P", 3.0)] * 1000 + [("b", 2020, "Q", 2.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = previous_in_order(df, ["npa_ratio"], tie_break=["bank_type", "npa_ratio"])
    counts = {tuple(r[0:2]): r[2] for r in got.groupBy("banks", "previous_npa_ratio").count().collect()}
    assert got.count() == 1002
    assert counts == {("a", None): 1, ("a", 1.0): 1, ("a", 3.0): 999, ("b", None): 1}


def test_line_numbers_break_ties(spark):
    rows = [("a", 2019, "P", 1.0, 1), ("a", 2019, "P", 1.0, 2), ("a", 2020, "P", 4.0, 3)]
    df = spark.createDataFrame(rows, SCHEMA + ", line_id int")
    got = previous_in_order(df, ["npa_ratio"], tie_break=["line_id"])
    assert sorted((r.line_id, r.previous_npa_ratio) for r in got.collect()) == [(1, None), (2, 1.0), (3, 1.0)]


def test_one_large_bank_year_split_over_tasks(spark):
    # One bank-year holds most rows, all distinct; sliced over partitions it
    # must still chain each row to the one before it, across slice edges.
    rows = [("a", 2019, "P", float(i)) for i in range(3)]
    rows += [("a", 2020, "P", float(i)) for i in range(4000)]
    rows += [("a", 2020, "P", 7.0)] * 3000  # copies spread over slices as well
    rows += [("a", 2021, None, None), ("b", 2020, "Q", 2.0), (None, 2020, "Q", 5.0), (None, 2020, "Q", 6.0)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(8)
    # Keep all range partitions, so the large bank-year really spans several.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        got = previous_in_order(df, ["npa_ratio"], tie_break=["bank_type", "npa_ratio"])
        assert _norm([tuple(r) for r in got.collect()]) == _norm(_brute(rows))
        ranged = df.repartitionByRange("banks", "year", "bank_type", "npa_ratio")
        spans = ranged.where("banks = 'a' and year = 2020").select(F.spark_partition_id()).distinct().count()
        assert spans > 1
    finally:
        spark.conf.set(key, before)


def test_only_large_entities_are_cut_into_slices(spark):
    rows = [(bank, 2000 + i % 7, "P", float(i % 50)) for bank, n in (("a", 900), ("b", 20), ("c", 1), (None, 300)) for i in range(n)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(8)
    for limit in (0, 100, 1000):  # all, some and no entities are sliced
        got = previous_in_order(df, ["npa_ratio"], tie_break=["bank_type", "npa_ratio"], window_rows=limit)
        assert _norm([tuple(r) for r in got.collect()]) == _norm(_brute(rows))
        # Slices are stored; the rows of small entities come from the input itself.
        assert bool(got.inputFiles()) == (limit < 1000)
