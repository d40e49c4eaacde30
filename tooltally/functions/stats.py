"""Aggregate expressions for descriptive statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate6(x: Column) -> Column:
    """Round to 6 decimals, then truncate toward zero to a whole number, so
    float noise such as 2.9999999 cannot change the integer."""
    return F.round(x, 6).cast("bigint")


def pct(part: Column, whole: Column, scale: int = 2) -> Column:
    """100 × part ÷ whole, rounded half-even; null when ``whole`` is 0."""
    return F.bround(F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double")), scale)


def ratio(part: Column, whole: Column) -> Column:
    """part ÷ whole as a double; null when ``whole`` is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))
