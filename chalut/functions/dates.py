"""Calendar keys, durations, ages and reporting periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The calendar dimension covers these years; dates outside map to the unknown key.
CALENDAR_FIRST_YEAR = 1990
CALENDAR_LAST_YEAR = 2050
UNKNOWN_KEY = -1


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_key(col: Column | str) -> Column:
    """yyyyMMdd integer key of a date inside the calendar, else -1 (NULL included)."""
    d = _c(col)
    y = F.year(d)
    inside = y.between(CALENDAR_FIRST_YEAR, CALENDAR_LAST_YEAR)
    key = y * 10000 + F.month(d) * 100 + F.dayofmonth(d)
    return F.coalesce(F.when(inside, key), F.lit(UNKNOWN_KEY)).cast("int")


def key_to_date(key: Column | str) -> Column:
    """Date of a calendar key; NULL for the unknown key."""
    k = _c(key)
    return F.when(k != UNKNOWN_KEY, F.to_date(k.cast("string"), "yyyyMMdd"))


def duration_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from start to end; 0 on the same day; NULL if a date is missing or reversed."""
    s, e = _c(start), _c(end)
    return F.when(e >= s, F.datediff(e, s)).cast("int")


def age_years(birth: Column | str, ref: Column) -> Column:
    """Difference of calendar years between a birth date and the reference date."""
    return F.year(ref) - F.year(_c(birth))


def same_day_years_before(ref: dt.date, years: int) -> dt.date:
    """The reference date moved back whole years; 29 February becomes the 28th."""
    if years == 0:
        return ref
    y = ref.year - years
    try:
        return ref.replace(year=y)
    except ValueError:
        return ref.replace(year=y, day=28)


def month_of(col: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_c(col), "month")


def as_date(value: str | dt.date) -> dt.date:
    """Accept an ISO text or a date."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
