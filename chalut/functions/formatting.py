"""Display formats: French number and date text for reports and exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Narrow no-break space between thousands groups, comma as decimal mark,
# en dash for a missing value.
THOUSANDS = "\u202f"
DECIMAL = ","
MISSING = "\u2013"


def format_amount(col: Column | str, decimals: int = 2) -> Column:
    """Round half away from zero and format as '1 234 567,89' (U+202F groups); NULL/NaN → '–'."""
    c = F.col(col) if isinstance(col, str) else col
    c = c.cast("double")
    rounded = F.round(c, decimals) + F.lit(0.0)
    text = F.translate(F.format_number(rounded, decimals), ",.", THOUSANDS + DECIMAL)
    return F.when(c.isNull() | F.isnan(c), F.lit(MISSING)).otherwise(text)


def format_day(col: Column | str) -> Column:
    """dd/MM/yyyy, or '–' when missing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.date_format(c, "dd/MM/yyyy"), F.lit(MISSING))


def format_month(col: Column | str) -> Column:
    """MM/yyyy, or '–' when missing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.date_format(c, "MM/yyyy"), F.lit(MISSING))
