"""Reading reports and panels, and storing, exporting and reloading panels."""

from npaflow.sources.panel import (
    export_panel_csv,
    load_panel_export,
    read_panel,
    read_panel_csv,
    save_panel,
    read_saved_panel,
    validate_panel_export,
)
from npaflow.sources.report import csv_records, read_report, read_report_csv
from npaflow.sources.versioned import VersionedTable

__all__ = [
    "VersionedTable",
    "csv_records",
    "export_panel_csv",
    "load_panel_export",
    "read_panel",
    "read_panel_csv",
    "read_report",
    "read_report_csv",
    "read_saved_panel",
    "save_panel",
    "validate_panel_export",
]
