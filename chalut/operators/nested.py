"""Flattening nested arrays of objects into child tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_children(df: DataFrame, parent_key: str | list[str], array_col: str,
                   fields: dict[str, str], position: str | None = None) -> DataFrame:
    """One child row per element of ``array_col``, carrying the parent key.

    ``fields`` maps output column names to element field names. NULL, absent
    and empty arrays give no child; a NULL element gives a child whose fields
    are all NULL, so the key checks report it. ``position`` adds the 0-based
    element index. Runs row by row with no shuffle.
    """
    keys = [parent_key] if isinstance(parent_key, str) else list(parent_key)
    exploded = df.select(*keys, F.posexplode(array_col).alias("_pos", "_elem"))
    cols = [F.col(k) for k in keys] + [F.col("_elem")[src].alias(dst) for dst, src in fields.items()]
    if position:
        cols.append(F.col("_pos").alias(position))
    return exploded.select(*cols)


def unpivot_single_object(df: DataFrame, key: str, array_col: str, fields: list[str],
                          name_col: str, value_col: str) -> DataFrame:
    """Unpivot the one object of ``array_col`` into (key, field name, value) rows.

    Only the first element is read (arrays holding several objects are refused
    by the staging checks). NULL values are dropped; zeros are kept. Fields
    outside ``fields`` are ignored.
    """
    elem = F.get(F.col(array_col), 0)
    pairs = F.array(*[F.struct(F.lit(f).alias(name_col), elem[f].alias(value_col)) for f in fields])
    return (df.where(F.array_size(array_col) > 0)
              .select(key, F.inline(pairs))
              .where(F.col(value_col).isNotNull()))
