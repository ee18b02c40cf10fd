"""Bank-name normalisation.

``trim_spaces`` removes only ASCII spaces (U+0020), so a trailing no-break
space survives. The match key is the trimmed name in lower case; the display
name keeps only its first character upper-case ("HDFC BANK LTD." becomes
"Hdfc bank ltd."). Case mapping is Unicode-aware.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing ASCII spaces only."""
    return F.trim(_col(c))


def name_key(c: Column | str) -> Column:
    """Lower-case, space-trimmed name used for rule matching."""
    return F.lower(trim_spaces(c))


def display_name(c: Column | str) -> Column:
    """Sentence-case name: first character upper-case, the rest lower-case."""
    t = trim_spaces(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substr(t, F.lit(2))))


def match_key(c: Column | str) -> Column:
    """Name reduced to its lower-case letters and digits, for spotting spelling variants."""
    return F.regexp_replace(F.lower(_col(c)), r"[^\p{L}\p{N}]", "")
