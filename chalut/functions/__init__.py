"""Column functions: cleaning, parsing, bands, dates and display formats.

Each function maps Columns to a Column built from Spark's own expressions, so
it stays inside whole-stage code generation.
"""

from chalut.functions.text import (canonical_licence_type, clean_text, label_missing,
                                   strip_space, is_woman)
from chalut.functions.numbers import safe_int, null_unless, ratio, pct, variation
from chalut.functions.dates import (date_key, key_to_date, duration_days, age_years,
                                    same_day_years_before, month_of)
from chalut.functions.bands import Band, band_counts

__all__ = [
    "canonical_licence_type", "clean_text", "label_missing", "strip_space", "is_woman",
    "safe_int", "null_unless", "ratio", "pct", "variation",
    "date_key", "key_to_date", "duration_days", "age_years", "same_day_years_before",
    "month_of", "Band", "band_counts",
]
