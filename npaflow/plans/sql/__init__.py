"""Reference SQL for the jobs, written for DuckDB over the same tables.

Each ``.sql`` file states what one job returns, independently of the Spark
code; tests run both and compare. A file may start with ``-- uses: a, b`` to
name other files it reads as relations; metric files read ``panel_rows``,
which ``reference_sql`` binds to the stored panel or to the cleaned report.
Placeholders: ``{tie_break}`` orders a bank's rows after the year,
``{top_tie_break}`` orders top-N ties after the bank name, ``{sigma}`` is the
dispersion taken from the variance ``s.v``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent

PANEL_TIE_BREAK = (
    "bank_type ASC NULLS FIRST, gross_npas ASC NULLS FIRST, gross_advances ASC NULLS FIRST, npa_ratio ASC NULLS FIRST"
)
PANEL_TOP_TIE_BREAK = "bank_type ASC NULLS FIRST, gross_advances ASC NULLS FIRST, npa_ratio ASC NULLS FIRST"
REPORT_TIE_BREAK = "line_id ASC"
SIGMA_SQRT = "sqrt(s.v)"
SIGMA_LOG10 = "exp(0.5 * log10(s.v))"

_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)


def sql_text(name: str) -> str:
    """The raw text of ``<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def _deps(text: str) -> list[str]:
    m = _USES.search(text)
    return [d.strip() for d in m.group(1).split(",")] if m else []


def _collect(name: str, seen: list[str]) -> None:
    for dep in _deps(sql_text(name)):
        if dep not in seen:
            _collect(dep, seen)
            seen.append(dep)


def reference_sql(
    name: str,
    panel: str = "npa_panel",
    tie_break: str = PANEL_TIE_BREAK,
    top_tie_break: str = PANEL_TOP_TIE_BREAK,
    sigma: str = SIGMA_SQRT,
) -> str:
    """A self-contained query: ``<name>.sql`` with its dependencies as CTEs."""
    body = sql_text(name)
    needed: list[str] = []
    _collect(name, needed)
    if "panel_rows" in body and panel != "npa_panel" and panel not in needed:
        _collect(panel, needed)
        needed.append(panel)
    ctes = [f"{dep} AS (\n{sql_text(dep)}\n)" for dep in needed]
    if "panel_rows" in body:
        ctes.append(f"panel_rows AS (SELECT * FROM {panel})")
    body = body.replace("{tie_break}", tie_break).replace("{top_tie_break}", top_tie_break).replace("{sigma}", sigma)
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body}\n)"
