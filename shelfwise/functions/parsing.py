"""Parsing and stripping of raw feed text, as JVM-side column expressions.

Spark's own casts are more lenient than the feed format allows (``try_cast`` takes
``' 2025-7-1'`` as a date and ``'1d'`` as a number), so every parse is guarded
by an anchored pattern of exactly the accepted forms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end: Unicode spaces, tabs and the ASCII separators
# \x1c-\x1f, the same set Python's str.strip() removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"

# Accepted order-date forms: yyyy-MM-dd HH:mm:ss, yyyy-MM-ddTHH:mm:ss,
# yyyy-MM-dd and MM/dd/yyyy (the last two at midnight).
_ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
_US_DATE = r"^(\d{2})/(\d{2})/(\d{4})\z"

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
_NUMBER = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"


def strip_text(c: Column) -> Column:
    """Remove leading and trailing white space; inner spaces and case stay."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def is_blank(c: Column) -> Column:
    """NULL, empty, or white space only."""
    return c.isNull() | (strip_text(c) == F.lit(""))


def parse_order_timestamp(c: Column) -> Column:
    """Order-date text to TIMESTAMP_NTZ; other text and impossible dates give NULL."""
    iso = F.when(c.rlike(_ISO_DATE_TIME) | c.rlike(_ISO_DATE), c)
    us = F.when(c.rlike(_US_DATE), F.regexp_replace(c, _US_DATE, "$3-$1-$2"))
    return F.coalesce(iso, us).try_cast("timestamp_ntz")


def parse_number(c: Column) -> Column:
    """Numeric text to DOUBLE; anything else, and values too large for a double, give NULL."""
    value = F.when(c.rlike(_NUMBER), c).try_cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
