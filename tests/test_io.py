"""Reading report CSVs in order, storing, exporting and reloading panels."""

import csv
import os

from pyspark.sql import functions as F

from npaflow.schema import PANEL_SCHEMA
from npaflow.sources import export_panel_csv, load_panel_export, read_report_csv, save_panel
from npaflow.sources.versioned import VersionedTable


def _write_report_csv(path, n, start=0):
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(["year", "banks", "gross_npas", "gross_advances", "gross_npas_to_gr"])
        for i in range(start, start + n):
            w.writerow(["2020" if i % 500 == 0 else "", f"Bank {i:07d}", f"{i},000", " 1 ", "1.5%"])


def test_csv_order_survives_many_splits(spark, scratch):
    folder = os.path.join(scratch, "reports")
    os.makedirs(folder)
    _write_report_csv(os.path.join(folder, "a.csv"), 30000)
    _write_report_csv(os.path.join(folder, "b.csv"), 12000, start=50000)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 4
        lines = read_report_csv(spark, folder)
        rows = lines.select("line_id", "report_file", "banks", "gross_advances").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 42000
    assert len({r["line_id"] for r in rows}) == 42000
    for name in ("a.csv", "b.csv"):
        ordered = [r["banks"] for r in sorted((r for r in rows if r["report_file"].endswith(name)), key=lambda r: r["line_id"])]
        assert ordered == sorted(ordered)
    # cells are kept exactly, spaces included
    assert {r["gross_advances"] for r in rows} == {" 1 "}


def test_save_panel_replaces_earlier_content(spark, scratch):
    root = os.path.join(scratch, "panel")
    first = spark.createDataFrame([(2019, "A", "x", 1.0, 2.0, 3.0), (None, "A", "y", None, 1.0, None)], PANEL_SCHEMA)
    second = spark.createDataFrame([(2020, "B", "z", 4.0, 5.0, 6.0)], PANEL_SCHEMA)
    back = save_panel(first, root)
    assert sorted(back.collect(), key=str) == sorted(first.collect(), key=str)
    assert back.schema == PANEL_SCHEMA
    back = save_panel(second, root)
    assert back.collect() == second.collect()
    # a second run with the same content gives the same table
    assert save_panel(second, root).collect() == second.collect()


def test_export_round_trip_keeps_nulls_quotes_and_doubles(spark, scratch):
    # names with commas, quotes and a trailing no-break space are invented for the test
    rows = [
        (2021, "FOREIGN BANKS", 'Bank "Q", Ltd', 0.1, 1e-7, None),
        (None, "FOREIGN BANKS", "Plain ", None, 123456789.123, 2.5),
        (2022, "PRIVATE SECTOR BANKS", " padded ", 1 / 3, 2.0, 0.0),
    ]
    df = spark.createDataFrame(rows, PANEL_SCHEMA)
    back = export_panel_csv(df, os.path.join(scratch, "export"))
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_load_panel_export_quarantines_bad_rows(spark, scratch):
    # export cells invented for the test, including a repeated header line
    cells = spark.createDataFrame(
        [
            (1, "f", "2020", "FOREIGN BANKS", " Bank A ", "1.5", "10", "15"),
            (2, "f", "year", "bank_type", "banks", "gross_npas", "gross_advances", "npa_ratio"),
            (3, "f", "2020", "COOPERATIVE BANKS", "Bank B", "1", "2", "3"),
            (4, "f", "20l9", "FOREIGN BANKS", "Bank C", "1", "2", "3"),
            (5, "f", "2021", " foreign banks ", "Bank D", "1", "2", "3"),
            (6, "f", "2021", "FOREIGN BANKS", "Bank E", "NULL", "1,000", "3"),
            (7, "f", "2021", "FOREIGN BANKS", "Bank F", "", None, "2.5%"),
            (8, "f", "2021", "PUBLIC SECTOR BANKS", "Bank G", "", None, "-1e2"),
            (9, "f", "2021", "PUBLIC SECTOR BANKS", "  ", "1", "1", "1"),
        ],
        "export_row bigint, export_file string, year string, bank_type string, banks string, "
        "gross_npas string, gross_advances string, npa_ratio string",
    )
    q = os.path.join(scratch, "quarantine")
    good = load_panel_export(cells, q).collect()
    assert [(r["export_row"], r["banks"], r["gross_npas"], r["npa_ratio"]) for r in sorted(good)] == [
        (1, "Bank A", 1.5, 15.0), (8, "Bank G", None, -100.0)]
    bad = VersionedTable(spark, q).read()
    assert sorted(r["export_row"] for r in bad.collect()) == [2, 3, 4, 5, 6, 7, 9]
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_file_offsets_are_prefix_sums_in_name_order(spark):
    from npaflow.sources.report import file_offsets

    sizes = {f"f{(i * 37) % 101:03d}.csv": (i * 13) % 7 + 1 for i in range(60)}
    files = spark.createDataFrame(list(sizes.items()), "report_file string, _file_n long")
    got = {r.report_file: r._file_offset for r in file_offsets(files, ranges=5).collect()}
    running, want = 0, {}
    for name in sorted(sizes):
        want[name] = running
        running += sizes[name]
    assert got == want
