"""Many figures of one table from one pass over it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def fused(table: DataFrame, key: str, facts: dict[str, Column], figures: dict[str, Column]) -> DataFrame:
    """One row of ``figures`` over what ``facts`` says about each value of ``key``.

    ``facts`` are aggregates over the rows of one key, ``figures`` aggregates over
    the keys. A count of distinct keys is then a plain count, so any number of
    them, each under its own condition, costs one shuffle of partial aggregates.
    """
    return table.groupBy(key).agg(*[c.alias(n) for n, c in facts.items()]).agg(*[c.alias(n) for n, c in figures.items()])
