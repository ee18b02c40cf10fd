"""Segment rules, summary-line phrases and subtotal labels.

A bank's segment is decided by ordered name patterns tested against its
lower-case match key: the first rule with a matching pattern wins, and a name
that matches none is foreign. Rules are data, compiled into one ``CASE WHEN``
column, so callers can pass their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

PUBLIC_SECTOR_BANKS = "PUBLIC SECTOR BANKS"
PRIVATE_SECTOR_BANKS = "PRIVATE SECTOR BANKS"
SMALL_FINANCE_BANKS = "SMALL FINANCE BANKS"
FOREIGN_BANKS = "FOREIGN BANKS"

# The four segment labels used throughout the panel.
SEGMENT_LABELS = (PUBLIC_SECTOR_BANKS, PRIVATE_SECTOR_BANKS, SMALL_FINANCE_BANKS, FOREIGN_BANKS)


@dataclass(frozen=True)
class SegmentRule:
    """A segment label and the name patterns that select it."""

    label: str
    starts_with: tuple[str, ...] = ()
    ends_with: tuple[str, ...] = ()
    contains: tuple[str, ...] = ()

    def matches(self, key: Column) -> Column:
        tests = (
            [key.startswith(p) for p in self.starts_with]
            + [key.endswith(p) for p in self.ends_with]
            + [key.contains(p) for p in self.contains]
        )
        if not tests:
            return F.lit(False)
        out = tests[0]
        for t in tests[1:]:
            out = out | t
        return out


# Default name rules, in the order they are tested (these values must stay as
# written: they decide which segment each bank name falls into).
DEFAULT_SEGMENT_RULES = (
    SegmentRule(
        PUBLIC_SECTOR_BANKS,
        starts_with=(
            "state bank", "canara", "central bank", "indian bank", "punjab", "uco bank",
            "union bank", "united bank", "corporation bank", "dena bank", "oriental bank",
            "syndicate bank", "vijaya bank", "allahabad bank", "andhra bank", "bharatiya mahila",
        ),
        ends_with=("of baroda",),
        contains=("of india", "maharashtra", "overseas bank"),
    ),
    SegmentRule(
        PRIVATE_SECTOR_BANKS,
        contains=(
            "axis bank", "bandhan", "city union", "csb bank", "dcb bank", "dhanlaxmi",
            "federal bank", "hdfc bank", "icici bank", "idbi bank", "idfc", "indusind",
            "jammu", "karnataka", "karur vysya", "kotak mahindra", "nainital", "rbl bank",
            "south indian", "tamilnad mercantile", "yes bank", "lakshmi vilas",
        ),
    ),
    SegmentRule(SMALL_FINANCE_BANKS, contains=("small finance",)),
)

# Phrases that mark a line as a subtotal, system total or footnote rather than
# a bank, tested against the lower-case match key.
SUMMARY_PHRASES = (
    "all scheduled commercial banks",
    "public sector banks",
    "private sector banks",
    "small finance banks",
    "foreign banks",
    "nationalised banks",
    "source:",
    "mergers",
)

# Lower-case names of the segment subtotal lines, mapped to their labels.
SUBTOTAL_LABELS = {
    "public sector banks": PUBLIC_SECTOR_BANKS,
    "private sector banks": PRIVATE_SECTOR_BANKS,
    "small finance banks": SMALL_FINANCE_BANKS,
    "foreign banks": FOREIGN_BANKS,
}

# Lower-case name of the line that ends a year block with the whole system's amounts.
SYSTEM_TOTAL = "all scheduled commercial banks"


def classify_segment(key: Column, rules=DEFAULT_SEGMENT_RULES, default: str = FOREIGN_BANKS) -> Column:
    """Segment label of the first rule matching ``key``; ``default`` otherwise (also for NULL)."""
    out = None
    for rule in rules:
        cond = F.coalesce(rule.matches(key), F.lit(False))
        out = F.when(cond, F.lit(rule.label)) if out is None else out.when(cond, F.lit(rule.label))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


def is_summary_name(key: Column, phrases=SUMMARY_PHRASES) -> Column:
    """True for lines that are not banks: NULL or empty key, or any summary phrase."""
    cond = key.isNull() | (key == "")
    for p in phrases:
        cond = cond | key.contains(p)
    return F.coalesce(cond, F.lit(True))


def subtotal_label(key: Column, labels=None) -> Column:
    """Upper-case segment label when ``key`` is exactly a subtotal name, else NULL."""
    labels = SUBTOTAL_LABELS if labels is None else labels
    out = None
    for name, label in labels.items():
        cond = key == F.lit(name)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out if out is not None else F.lit(None).cast("string")
