"""Numeric parsing, guards and ratios that never raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_int(col: Column | str) -> Column:
    """Parse text as a 32-bit integer.

    Leading and trailing spaces are removed; what remains must be an optional
    sign followed by digits and fit in 32 bits, else the result is NULL. Tabs,
    decimals ('1998.0') and empty text give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("int"))


def null_unless(col: Column | str, valid: Column) -> Column:
    """Keep the value where ``valid`` holds, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(valid, c)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when either is NULL or den is 0."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def pct(num: Column, den: Column) -> Column:
    """100 × num / den; NULL when the base is 0 or NULL."""
    return ratio(num, den) * F.lit(100.0)


def variation(current: Column, previous: Column) -> Column:
    """(current − previous) / |previous| × 100; NULL without a usable base."""
    cur = current.cast("double")
    prev = previous.cast("double")
    return F.try_divide(cur - prev, F.when(prev != 0, F.abs(prev))) * F.lit(100.0)
