"""Dispersion from a variance.

``sqrt`` is the standard deviation. ``log10`` is ``exp(0.5 * log10(v))``, which
is what the formula ``EXP(0.5 * LOG(v))`` computes when ``LOG`` is base 10:
``v ** (0.5 / ln 10)``. Both are NULL for a zero, negative or NULL variance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGMA_MODES = ("sqrt", "log10")


def sigma(variance: Column, mode: str = "sqrt") -> Column:
    """Dispersion from ``variance`` in the given mode; NULL unless variance > 0."""
    if mode == "sqrt":
        value = F.sqrt(variance)
    elif mode == "log10":
        value = F.exp(F.lit(0.5) * F.log10(variance))
    else:
        raise ValueError(f"sigma mode must be one of {SIGMA_MODES}, got {mode!r}")
    return F.when(variance > 0, value)
