"""Segment ratios before a cutoff beside today's, on rows that are late, repeated or incomplete."""

import datetime as dt

from npaflow.operators import changes

CUTOFF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
EARLY, LATE = (dt.datetime(2026, month, 1, tzinfo=dt.timezone.utc) for month in (1, 7))
SCHEMA = (
    "line_id long, report_file string, year int, bank_type string, banks string, "
    "gross_npas double, gross_advances double, npa_ratio double, loaded_at timestamp"
)
ROWS = [
    # Filed again after the cutoff.
    (1, "a", 2020, "P", "One", 10.0, 100.0, None, EARLY),
    (9, "b", 2020, "P", "One", 30.0, 100.0, None, LATE),
    # One line twice: the later file name wins.
    (2, "a", 2020, "P", "Two", 99.0, 100.0, None, EARLY),
    (2, "b", 2020, "P", "Two", 20.0, 100.0, None, EARLY),
    # Without a load time a row is in today's panel only, and any dated row wins over it.
    (3, "a", 2020, "Q", "Three", 5.0, 100.0, None, None),
    (4, "a", 2020, "P", "Two", 77.0, 100.0, None, None),
    # The latest filing is incomplete, so the bank drops out of today's ratio.
    (5, "a", 2021, "P", "One", 4.0, 100.0, None, EARLY),
    (6, "b", 2021, "P", "One", None, 100.0, None, LATE),
    # No year, no name, no loans.
    (7, "a", None, "P", "One", 1.0, 1.0, None, EARLY),
    (8, "b", 2022, "P", None, 1.0, 0.0, None, LATE),
]


def test_late_repeated_and_incomplete_rows(spark):
    got = changes.report_as_of(spark.createDataFrame(ROWS, SCHEMA), CUTOFF).collect()
    assert {tuple(r) for r in got} == {
        (2020, "P", 15.0, 25.0, 10.0, 1),
        (2020, "Q", None, 5.0, None, 0),
        (2021, "P", 4.0, None, None, 0),
        (2022, "P", None, None, None, 1),
    }


def test_bank_years_are_shuffled_once(spark):
    df = changes.report_as_of(spark.createDataFrame(ROWS, SCHEMA), CUTOFF)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(banks") == 1
