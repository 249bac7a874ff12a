"""Text cleaning and canonical labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label shown for a missing text attribute in marts and indicators.
NOT_GIVEN = "Non renseigné"
# Label of the unknown municipality (feminine agreement with "commune").
NOT_GIVEN_F = "Non renseignée"

# Canonical licence-type spellings: patterns tried in order, first match wins.
# Patterns are SQL LIKE patterns, case-sensitive and matched on the whole text.
COASTAL = "Côtière"
OFFSHORE = "Hauturière"
LICENCE_TYPE_RULES = [
    ("C%ti%re", COASTAL),
    ("C%tiere", COASTAL),
    ("Ha%ri%re", OFFSHORE),
    ("Haut%", OFFSHORE),
]


def clean_text(col: Column | str, max_len: int | None = None) -> Column:
    """Trim spaces, turn blank text into NULL and cut to ``max_len`` characters."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.trim(c)
    out = F.when(trimmed != "", trimmed)
    if max_len is not None:
        out = F.substring(out, 1, max_len)
    return out


def cut(col: Column | str, max_len: int) -> Column:
    """First ``max_len`` characters, untrimmed; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, max_len)


def canonical_licence_type(col: Column | str) -> Column:
    """Map the dirty spellings of a licence type to its canonical label."""
    c = F.col(col) if isinstance(col, str) else col
    out = c
    for pattern, label in reversed(LICENCE_TYPE_RULES):
        out = F.when(c.like(pattern), F.lit(label)).otherwise(out)
    return out


def label_missing(col: Column | str, label: str = NOT_GIVEN,
                  sentinel: str | None = None) -> Column:
    """Replace NULL (and an optional sentinel text) with ``label``."""
    c = F.col(col) if isinstance(col, str) else col
    if sentinel is not None:
        c = F.when(c != sentinel, c)
    return F.coalesce(c, F.lit(label))


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs, Unicode spaces)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$", "")


def is_woman(sex: Column | str) -> Column:
    """True when the sex text, stripped and upper-cased, starts with F; NULL is false."""
    c = F.col(sex) if isinstance(sex, str) else sex
    return F.coalesce(F.upper(strip_space(c)).startswith("F"), F.lit(False))
