"""The two roundings of published figures.

``round_exact`` rounds the exact binary value of a double half to even, the way
Python's built-in ``round`` does (2.675 is stored just below 2.675, so it rounds
to 2.67). ``round_scaled`` scales by 10**n, rounds half to even and scales back,
the way numpy and pandas round (2.675 * 100 is 267.49999999999997, so 2.67;
but 0.125 * 100 is exactly 12.5, so 0.12). Both return 0.0 rather than -0.0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_exact(c: Column, digits: int) -> Column:
    """Half-to-even rounding of the exact binary value (``format_number`` is exact)."""
    text = F.regexp_replace(F.format_number(c, digits), ",", "")
    return text.try_cast("double") + F.lit(0.0)


def round_scaled(c: Column, digits: int) -> Column:
    """Half-to-even rounding of the value scaled by 10**digits."""
    scale = float(10 ** digits)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale) + F.lit(0.0)
