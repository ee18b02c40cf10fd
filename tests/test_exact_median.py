"""The binned exact median equals a sorted-list median for any bin count."""

import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from npaflow.operators.metrics import exact_median

ROWS = st.tuples(st.sampled_from(["x", "y", None]), st.one_of(st.none(), st.sampled_from([0.0, 1.5, 2.0, 2.0, 3.25, -4.0, 10.0, 99.99])))


def _brute(rows):
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    return {k: (statistics.median(vs), len(vs), min(vs), max(vs)) for k, vs in groups.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROWS, min_size=1, max_size=40), bins=st.integers(1, 6))
def test_matches_sorted_median(spark, rows, bins):
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r.median, r.n, r.lo, r.hi) for r in exact_median(df, ["k"], "v", bins=bins).collect()}
    assert got == _brute(rows)


def test_large_group_with_many_distinct_values(spark):
    df = spark.range(0, 20001).selectExpr("'g' as k", "cast(id * 7 % 20001 as double) / 10 as v")
    r = exact_median(df, ["k"], "v", bins=16).collect()[0]
    assert (r.median, r.n, r.lo, r.hi) == (1000.0, 20001, 0.0, 2000.0)
