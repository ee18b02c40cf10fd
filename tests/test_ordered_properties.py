"""Bucketed document-order operators equal a plain per-file window at any bucket size."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from npaflow.functions.names import name_key
from npaflow.functions.rules import subtotal_label
from npaflow.operators.ordered import backfill_labels, document_structure, year_from_marker, year_marker
from npaflow.schema import REPORT_SCHEMA

YEARS = st.sampled_from([None, "", "  ", "2019", "2019-20", " 2020 ", "FY2019", "2011 (revised)"])
NAMES = st.sampled_from(["A bank", "PUBLIC SECTOR BANKS", "foreign banks", "Note", None, ""])


def _global(lines):
    w = Window.partitionBy("report_file").orderBy("line_id")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = lines.withColumn("_m", year_marker("year")).withColumns(
        {
            "line_no": F.row_number().over(w),
            "block_id": F.count("_m").over(run),
            "block_marker": F.last("_m", ignorenulls=True).over(run),
        }
    )
    d = d.withColumn("_l", subtotal_label(name_key("banks")))
    after = Window.partitionBy("report_file", "block_id").orderBy("line_id").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    d = d.withColumn("label", F.first("_l", ignorenulls=True).over(after))
    return d.select("line_id", "line_no", "block_id", year_from_marker("block_marker").alias("y"), "label")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    cells=st.lists(st.tuples(st.integers(0, 2), YEARS, NAMES), min_size=1, max_size=60),
    bucket=st.integers(1, 9),
    gap=st.integers(1, 3),
)
def test_bucketed_equals_global(spark, cells, bucket, gap):
    rows = [
        (i * gap, f"f{file}", year, name, None, None, None, None)
        for i, (file, year, name) in enumerate(cells)
    ]
    lines = spark.createDataFrame(rows, REPORT_SCHEMA)
    s = document_structure(lines, bucket_lines=bucket)
    s = backfill_labels(s, subtotal_label(name_key("banks")), out_col="label")
    got = s.select("line_id", "line_no", "block_id", year_from_marker("block_marker").alias("y"), "label")
    assert sorted(got.collect()) == sorted(_global(lines).collect())
