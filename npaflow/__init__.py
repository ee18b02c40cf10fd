"""npaflow: Spark jobs that clean bank-wise NPA reports and measure credit risk.

The package turns a messy, spreadsheet-style regulatory report (one row per
CSV line, years written once per block, subtotals and footnotes mixed in) into
a typed bank x year panel, then computes credit-risk metrics over that panel:
period-over-period change, loan-weighted ratios, growth divergence, peer
dispersion, top-N concentration, volatility and z-score anomalies.

Every operator is a plain function from DataFrame to DataFrame, built from
Spark's own relational operators so that Catalyst plans and distributes it.

Sub-packages:

* ``functions``  - Column helpers: rounding, number parsing, names, rules.
* ``sources``    - reading reports and panels, storing and exporting them.
* ``operators``  - cleaning steps, ordered (document-order) steps and metrics.
* ``plans``      - whole jobs that read tables from a folder and run a query.
* ``streaming``  - incremental versions of the cleaning and metric jobs.
"""

from npaflow.schema import PANEL_COLUMNS, PANEL_SCHEMA, REPORT_SCHEMA

__all__ = ["PANEL_COLUMNS", "PANEL_SCHEMA", "REPORT_SCHEMA"]
