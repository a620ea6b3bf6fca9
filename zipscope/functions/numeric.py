"""Numeric text and integer truncation.

Sale prices and areas arrive as text with thousands commas, padding, two
decimals or a dash for "no value". They are parsed once, on load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_numeric_text(col: Column | str) -> Column:
    """Trim, drop thousands commas and parse a decimal number as double; anything else is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    cleaned = F.regexp_replace(F.trim(c), ",", "")
    return F.when(cleaned.rlike(DECIMAL_TEXT), cleaned.try_cast("double"))


def trunc_int(col: Column | str) -> Column:
    """Truncate toward zero to a 32-bit integer; NULL when out of range."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("int")
