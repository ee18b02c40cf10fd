"""Schemas of the raw report, the clean panel and the panel export."""

from __future__ import annotations

from pyspark.sql import types as T

# One raw report line. Every cell is kept as text; line_id gives document order
# within a report file and loaded_at is when that file was loaded.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("report_file", T.StringType(), True),
        T.StructField("year", T.StringType(), True),
        T.StructField("banks", T.StringType(), True),
        T.StructField("gross_npas", T.StringType(), True),
        T.StructField("gross_advances", T.StringType(), True),
        T.StructField("gross_npas_to_gr", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

# The cells of a report line as they appear in a CSV export, without lineage.
REPORT_CELL_COLUMNS = ["year", "banks", "gross_npas", "gross_advances", "gross_npas_to_gr"]

# The bank x year panel that every metric reads.
PANEL_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType(), True),
        T.StructField("bank_type", T.StringType(), True),
        T.StructField("banks", T.StringType(), True),
        T.StructField("gross_npas", T.DoubleType(), True),
        T.StructField("gross_advances", T.DoubleType(), True),
        T.StructField("npa_ratio", T.DoubleType(), True),
    ]
)
PANEL_COLUMNS = [f.name for f in PANEL_SCHEMA.fields]

# The panel produced by cleaning a report, with lineage columns in front.
CLEAN_SCHEMA = T.StructType([REPORT_SCHEMA["line_id"], REPORT_SCHEMA["report_file"], *PANEL_SCHEMA.fields])
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# Cells of a panel export read back as text.
EXPORT_CELLS_SCHEMA = T.StructType(
    [
        T.StructField("export_row", T.LongType(), True),
        T.StructField("export_file", T.StringType(), True),
    ]
    + [T.StructField(name, T.StringType(), True) for name in PANEL_COLUMNS]
)

# Default columns that order a bank's rows when no line order is known:
# year first, then the remaining panel columns break ties.
PANEL_TIE_BREAK = ("bank_type", "gross_npas", "gross_advances", "npa_ratio")
# When rows come from a report, document order breaks ties instead.
REPORT_TIE_BREAK = ("line_id",)
