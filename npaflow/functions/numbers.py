"""Parsing of amount and ratio cells written as text.

Report cells hold Indian or western thousands separators (``1,23,456.50``,
``123,456.50``), spaces (``1 234``), percent signs, dashes for "not reported"
and the odd note. The rule applied here:

1. NULL, or one of the null tokens after trimming spaces, is NULL.
2. Otherwise every comma and space is removed.
3. If no digit is left, the cell is NULL.
4. If the text starts with a number, that number is the value
   (``12.5%`` gives 12.5); if it does not (``(12)``, ``Rs12``), the value is 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells that mean "not reported", compared after trimming spaces.
NULL_TOKENS = ("-", "", "0", "0.0")

# A leading number: optional sign, digits with an optional fraction or a bare
# fraction, then an optional exponent.
NUMBER_PREFIX = r"^([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(cell: Column | str, null_tokens=NULL_TOKENS) -> Column:
    """True when the cell is NULL or one of ``null_tokens`` after trimming spaces."""
    c = _col(cell)
    return c.isNull() | F.trim(c).isin(*null_tokens)


def _stripped(cell: Column) -> Column:
    return F.translate(cell, ", ", "")


def cell_has_digit(cell: Column | str) -> Column:
    """True when a digit remains once commas and spaces are removed."""
    return _stripped(_col(cell)).rlike("[0-9]")


def number_prefix(cell: Column | str) -> Column:
    """The leading number of the cell with commas and spaces removed, or ''."""
    return F.regexp_extract(_stripped(_col(cell)), NUMBER_PREFIX, 1)


def parse_amount(cell: Column | str, null_tokens=NULL_TOKENS) -> Column:
    """Parse an amount or ratio cell to DOUBLE by the rule in the module docstring."""
    c = _col(cell)
    prefix = number_prefix(c)
    # A non-empty prefix always holds a digit, so the digit test only runs for
    # the rare cells that do not start with a number.
    return (
        F.when(is_null_token(c, null_tokens), F.lit(None).cast("double"))
        .when(prefix != "", prefix.try_cast("double"))
        .when(cell_has_digit(c), F.lit(0.0))
        .otherwise(F.lit(None).cast("double"))
    )
