"""Where jobs find their input tables and put their outputs.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(``npa_report_lines``, ``npa_panel``, ``npa_export_cells``). Outputs go under the
shared folder (``spark.checkpoint.dir``), in a sub-folder named after the data
folder, so that jobs over different inputs never mix their tables.
"""

from __future__ import annotations

import hashlib
import posixpath
import re

from pyspark.sql import DataFrame, SparkSession

from npaflow.schema import EXPORT_CELLS_SCHEMA
from npaflow.session import shared_path
from npaflow.sources.report import read_report

REPORT_LINES = "npa_report_lines"
PANEL = "npa_panel"
EXPORT_CELLS = "npa_export_cells"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in the data folder ``root``."""
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the data folder ``root``."""
    if name == REPORT_LINES:
        return read_report(spark, table_path(root, name))
    reader = spark.read.schema(EXPORT_CELLS_SCHEMA) if name == EXPORT_CELLS else spark.read
    return reader.parquet(table_path(root, name))


def dataset_tag(root: str) -> str:
    """A folder-safe, stable name for the data folder ``root``."""
    clean = root.rstrip("/")
    base = re.sub(r"[^A-Za-z0-9._-]+", "_", posixpath.basename(clean) or "data")
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def output_path(spark: SparkSession, root: str, *parts: str) -> str:
    """Output location for tables derived from the data folder ``root``."""
    return shared_path(spark, "tables", dataset_tag(root), *parts)
