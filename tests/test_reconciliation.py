"""Control lines against the bank lines above them, worked by hand, at several bucket sizes."""

import pytest

from npaflow.operators import subtotal_reconciliation

# (year, name, NPAs, advances); amounts and names are made up for the test.
LINES = [
    ("", "Early bank", "1", "10"),
    ("", "Foreign Banks", "2", "10"),
    ("2020", "Bank A", "5", "50"),
    ("", "Bank B", "-", "30"),
    ("", "NATIONALISED BANKS", "99", "99"),
    ("", " public sector banks ", "6.5", "80"),
    ("", "Bank C", "-", "-"),
    ("", "PRIVATE SECTOR BANKS", "3", "x"),
    ("", "Bank D", "2.25", "20"),
    ("", "ALL SCHEDULED COMMERCIAL BANKS", "10", "100"),
    ("", "Bank E", "4", "40"),
    ("", "FOREIGN BANKS", "6", "60"),
    ("", "All scheduled commercial banks", "11.25", "-"),
    ("2021", "SMALL FINANCE BANKS", "1", "1"),
]
WANT = {
    1: (None, "FOREIGN BANKS", 1, 2.0, 1.0, 1.0, 10.0, 10.0, 0.0),
    5: (2020, "PUBLIC SECTOR BANKS", 2, 6.5, 5.0, 1.5, 80.0, 80.0, 0.0),
    7: (2020, "PRIVATE SECTOR BANKS", 1, 3.0, None, None, None, None, None),
    9: (2020, "ALL SCHEDULED COMMERCIAL BANKS", 4, 10.0, 7.25, 2.75, 100.0, 100.0, 0.0),
    11: (2020, "FOREIGN BANKS", 2, 6.0, 6.25, -0.25, 60.0, 60.0, 0.0),
    12: (2020, "ALL SCHEDULED COMMERCIAL BANKS", 5, 11.25, 11.25, 0.0, None, 140.0, None),
    13: (2021, "SMALL FINANCE BANKS", 0, 1.0, None, None, 1.0, None, None),
}


@pytest.mark.parametrize("bucket_lines", [1, 2, 5, 1 << 18])
def test_control_lines(spark, bucket_lines):
    rows = [(100 * f + k, f"file {f}", *line) for f in range(2) for k, line in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "line_id long, report_file string, year string, banks string, gross_npas string, gross_advances string")
    got = {r["line_id"]: tuple(r)[1:] for r in subtotal_reconciliation(lines, bucket_lines).collect()}
    assert got == {100 * f + k: (f"file {f}", *row) for f in range(2) for k, row in WANT.items()}
