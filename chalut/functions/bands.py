"""Ordered labelled bands and dense per-band counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Band:
    """A labelled range of values: low ≤ v and v < high (or v ≤ high); None leaves a side open."""

    label: str
    low: float | None = None
    high: float | None = None
    high_inclusive: bool = False

    def holds(self, c: Column) -> Column:
        cond = c.isNotNull()
        if self.low is not None:
            cond = cond & (c >= F.lit(self.low))
        if self.high is not None:
            cond = cond & ((c <= F.lit(self.high)) if self.high_inclusive else (c < F.lit(self.high)))
        return cond


def band_counts(df: DataFrame, value: Column | str, bands: list[Band], count_name: str,
                null_label: str | None = None) -> DataFrame:
    """One row per band, in band order, with the number of rows whose value it holds.

    Dense by construction: every band appears, empty ones with 0. With
    ``null_label``, a last band counts the rows whose value is NULL. The counts
    come from a single aggregation (no join to a band table).
    """
    c = F.col(value) if isinstance(value, str) else value
    conds = [(b.label, b.holds(c)) for b in bands]
    if null_label is not None:
        conds.append((null_label, c.isNull()))
    agg = df.agg(*[F.count_if(cond).cast("long").alias(f"_b{i}") for i, (_, cond) in enumerate(conds)])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("ordinal"), F.lit(label).alias("band"),
                 F.col(f"_b{i}").alias(count_name)) for i, (label, _) in enumerate(conds)])))
