"""Records of CSV files against Python's csv module, whatever the split size."""

import csv
import os
import random
from contextlib import contextmanager

import pytest

from npaflow.schema import REPORT_CELL_COLUMNS
from npaflow.sources import read_report, read_report_csv


@contextmanager
def split_size(spark, n):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    old = [spark.conf.get(name) for name in names]
    for name in names:
        spark.conf.set(name, str(n))
    try:
        yield
    finally:
        for name, value in zip(names, old):
            spark.conf.set(name, value)


def random_file(rng, n):
    """A well-formed CSV text of ``n`` records with invented cells of every odd kind."""
    parts = ["a", "Bank", " ", ",", '"', "\n", "\r\n", "\n\n", "é", "1,234", "'", "\\", ";", "\t", "#", " "]
    end = rng.choice(["\n", "\r\n"])
    quote_all = rng.random() < 0.3
    lines = [",".join(REPORT_CELL_COLUMNS)]
    for _ in range(n):
        cells = ["".join(rng.choice(parts) for _ in range(rng.choice([0, 0, 1, 3, 30]))) for _ in REPORT_CELL_COLUMNS]
        quoted = [quote_all or any(x in c for x in ',"\r\n') for c in cells]
        lines.append(",".join('"' + c.replace('"', '""') + '"' if q else c for c, q in zip(cells, quoted)))
        lines += [""] * rng.choice([0, 0, 0, 1, 2])
    return end.join(lines) + rng.choice(["", end])


@pytest.mark.parametrize("size", [64, 1000, 1 << 20])
def test_records_equal_the_csv_module(spark, scratch, size):
    rng = random.Random(size)
    want = {}
    for k in range(6):
        path = os.path.join(scratch, f"{k}.csv")
        with open(path, "w", newline="", encoding="utf-8") as file:
            file.write(random_file(rng, rng.choice([0, 1, 60])))
        with open(path, newline="", encoding="utf-8") as file:
            rows = [r for r in csv.reader(file) if r][1:]
        want |= {(f"{k}.csv", n): tuple(c or None for c in r) for n, r in enumerate(rows, 1)}
    with split_size(spark, size):
        rows = read_report_csv(spark, scratch).collect()
    got = {(os.path.basename(r["report_file"]), r["file_line"]): tuple(r[c] for c in REPORT_CELL_COLUMNS) for r in rows}
    assert len(got) == len(rows) and got == want
    # One numbering for all files, in the same order.
    in_order = sorted(rows, key=lambda r: r["line_id"])
    assert len({r["line_id"] for r in rows}) == len(rows)
    assert in_order == sorted(rows, key=lambda r: (r["report_file"], r["file_line"]))


def test_a_quoted_cell_over_many_splits(spark, scratch):
    note = "\n".join(f'line {k}, "quoted"' for k in range(2000))
    with open(os.path.join(scratch, "a.csv"), "w", newline="") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerows([REPORT_CELL_COLUMNS, ["2020", "Bank A", "1", "2", "3"], ["", note, "", "", ""], ["", "Bank B", "4", "5", "6"]])
    with split_size(spark, 500):
        rows = sorted(read_report(spark, scratch, fmt="csv").collect())
    assert [r["banks"] for r in rows] == ["Bank A", note, "Bank B"]
    assert [r["year"] for r in rows] == ["2020", None, None]
