"""A hand-made raw report (invented bank names and amounts) through every cleaning step."""

import datetime as dt

import pytest

from npaflow.operators import cleaning, ordered, quality
from npaflow.schema import REPORT_SCHEMA

LOADED = dt.datetime(2025, 1, 1)

# (year, banks, gross_npas, gross_advances, gross_npas_to_gr); blank cells are ''.
ROWS = [
    ("", "Early Bank", "1", "10", "10"),
    ("2025", "STATE BANK OF INDIA", "1,200.50", "1,00,000", "1.20"),
    ("", "CANARA BANK", "-", "5 000", "-"),
    ("", "PUBLIC SECTOR BANKS", "1,200.50", "1,05,000", "1.14"),
    ("", "HDFC BANK LTD.", "0", "800", "0.00"),
    ("", "Example Local Bank", "4", "200", "2%"),
    ("", "PRIVATE SECTOR BANKS", "", "", ""),
    ("", "STATE BANK OF ATLANTIS", "(3)", "60", "n.a."),
    ("", "FOREIGN BANKS", "", "", ""),
    ("", "Example Small Finance Bank", "2", "50", "4"),
    ("", "SMALL FINANCE BANKS", "", "", ""),
    ("", "ALL SCHEDULED COMMERCIAL BANKS", "", "", ""),
    ("2024-25", "NATIONALISED BANKS", "", "", ""),
    ("", "CANARA BANK", "90", "4500", "2"),
    ("", "Canara Bank", "99", "4500", "2.2"),
    ("", "PUBLIC SECTOR BANKS", "", "", ""),
    ("", "", "", "", ""),
    ("", "Source: annual returns", "", "", ""),
    ("", "Figures reflect mergers", "", "", ""),
    ("", "Note: provisional", "", "", ""),
]

PUB, PRI, SFB, FOR = "PUBLIC SECTOR BANKS", "PRIVATE SECTOR BANKS", "SMALL FINANCE BANKS", "FOREIGN BANKS"

# row -> (year, npas, advances, ratio, by rules, by subtotal)
EXPECTED = {
    1: (None, 1.0, 10.0, 10.0, FOR, None),
    2: (2025, 1200.5, 100000.0, 1.2, PUB, PUB),
    3: (2025, None, 5000.0, None, PUB, PUB),
    5: (2025, None, 800.0, 0.0, PRI, PRI),
    6: (2025, 4.0, 200.0, 2.0, FOR, PRI),
    8: (2025, 0.0, 60.0, None, PUB, FOR),
    10: (2025, 2.0, 50.0, 4.0, SFB, SFB),
    14: (2024, 90.0, 4500.0, 2.0, PUB, PUB),
    15: (2024, 99.0, 4500.0, 2.2, PUB, PUB),
    20: (2024, None, None, None, FOR, None),
}


def report(spark, blank=""):
    data = [
        (i + 1, "f1.csv") + tuple(blank if c == "" else c for c in r) + (LOADED,)
        for i, r in enumerate(ROWS)
    ]
    return spark.createDataFrame(data, REPORT_SCHEMA)


@pytest.mark.parametrize("blank", ["", None])
@pytest.mark.parametrize("bucket", [1, 3, 7, 1 << 18])
def test_clean_report_rules_and_subtotals(spark, blank, bucket):
    lines = report(spark, blank)
    for segments, idx in (("rules", 4), ("subtotals", 5)):
        got = {r["line_id"]: r for r in cleaning.clean_report(lines, segments=segments, bucket_lines=bucket).collect()}
        assert set(got) == set(EXPECTED)
        for line, exp in EXPECTED.items():
            r = got[line]
            assert (r["year"], r["gross_npas"], r["gross_advances"], r["npa_ratio"]) == exp[:4], line
            assert r["bank_type"] == exp[idx], (segments, line)
    names = {r["line_id"]: r["banks"] for r in cleaning.clean_report(lines).collect()}
    assert names[2] == "State bank of india" and names[5] == "Hdfc bank ltd."


def test_padding_and_case_change_nothing(spark):
    lines = report(spark)
    padded = lines.selectExpr("line_id", "report_file", "year", "concat('  ', lower(banks), ' ') as banks",
                              "gross_npas", "gross_advances", "gross_npas_to_gr", "loaded_at")
    a = cleaning.clean_report(lines).collect()
    b = cleaning.clean_report(padded).collect()
    assert sorted(a) == sorted(b)


@pytest.mark.parametrize("bucket", [1, 2, 5, 1 << 18])
def test_blocks_and_line_numbers(spark, bucket):
    lines = report(spark)
    blocks = {r["line_id"]: r["block_id"] for r in ordered.block_ids(lines, bucket).collect()}
    assert blocks == {i: (0 if i == 1 else 1 if i <= 12 else 2) for i in range(1, 21)}
    nums = {r["line_id"]: r["line_no"] for r in ordered.index_rows(lines, bucket).collect()}
    assert nums == {i: i for i in range(1, 21)}


@pytest.mark.parametrize("bucket", [1, 2, 3, ordered.DEFAULT_BUCKET_LINES])
def test_repeated_and_missing_markers_carry_over_buckets(spark, bucket):
    # File a comes back to a year, b has none, and c has its line 20 twice.
    years = {"a": ["2020", None, "2019", " ", "2020", None, None], "b": [None, ""], "c": ["FY2019", None, "2018"]}
    cells = [(10 * k + i, name, year) for k, (name, marks) in enumerate(years.items()) for i, year in enumerate(marks)]
    rows = [(i, name, year, "Bank", None, None, None, LOADED) for i, name, year in [*cells, cells[9]]]
    found = ordered.document_structure(spark.createDataFrame(rows, REPORT_SCHEMA), bucket_lines=bucket)
    got = sorted((r["line_id"], r["line_no"], r["block_id"], r["block_marker"] or "") for r in found.collect())
    assert got == [
        (0, 1, 1, "2020"), (1, 2, 1, "2020"), (2, 3, 2, "2019"), (3, 4, 2, "2019"), (4, 5, 3, "2020"), (5, 6, 3, "2020"), (6, 7, 3, "2020"),
        (10, 1, 0, ""), (11, 2, 0, ""),
        (20, 1, 1, "FY2019"), (20, 2, 2, "FY2019"), (21, 3, 2, "FY2019"), (22, 4, 3, "2018"),
    ]


def test_first_filing_dedup_removes_repeat(spark):
    clean = cleaning.clean_report(report(spark))
    kept = {r["line_id"] for r in cleaning.keep_first_filing(clean).collect()}
    assert kept == set(EXPECTED) - {15}


def test_undated_and_disagreement(spark):
    ann = cleaning.annotate_report(report(spark), segments="both")
    undated = {r["line_id"]: r["marker_text"] for r in quality.undated_lines(ann).collect()}
    assert undated == {1: None}
    differ = {r["line_id"] for r in quality.segment_disagreement(ann).collect()}
    assert differ == {1, 6, 8, 20}
    cells = {(r["line_id"], r["column_name"]): r["parsed_value"] for r in quality.unparsed_cells(ann).collect()}
    assert cells == {(8, "gross_npas"): 0.0, (8, "gross_npas_to_gr"): None}


def test_files_are_numbered_independently(spark):
    lines = report(spark)
    second = lines.selectExpr("line_id + 100 as line_id", "'f2.csv' as report_file", "year", "banks",
                              "gross_npas", "gross_advances", "gross_npas_to_gr", "loaded_at")
    # the second file starts without a year marker: its first lines are undated
    second = second.selectExpr("line_id", "report_file", "case when line_id = 102 then '' else year end as year",
                               "banks", "gross_npas", "gross_advances", "gross_npas_to_gr", "loaded_at")
    both = lines.unionByName(second)
    years = {r["line_id"]: r["year"] for r in ordered.fill_year(both, 4).collect()}
    assert years[2] == 2025 and years[12] == 2025
    assert years[102] is None and years[112] is None and years[113] == 2024
    nums = {r["line_id"]: r["line_no"] for r in ordered.index_rows(both, 4).collect()}
    assert nums[101] == 1 and nums[120] == 20
