"""Helpers that compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("npa_report_lines", "npa_panel", "npa_export_cells")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(got_rows, expected_rows, label: str = "") -> None:
    got, exp = normalise(got_rows), normalise(expected_rows)
    missing = list((exp - got).elements())[:5]
    extra = list((got - exp).elements())[:5]
    assert got == exp, f"{label}: missing {missing} extra {extra}"
