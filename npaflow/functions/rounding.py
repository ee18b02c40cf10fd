"""Rounding that agrees across engines.

Rounding a double directly depends on its binary value: 1.005 is stored as
1.00499999..., so some engines give 1.0 and others 1.01. Rounding to nine places
first fixes the value that is rounded; halves go away from zero. Values of any
size keep their magnitude.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column | str, places: int = 2) -> Column:
    """Round ``col`` to ``places`` decimals, halves away from zero; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(F.round(c.cast("double"), 9), places)
