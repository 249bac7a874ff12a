"""Aggregations, roll-ups, preferred rows, shares, top-k and one-row combinations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_rollup(parent: DataFrame, child: DataFrame, parent_key: str, child_key: str,
                  aggs: list[Column], zero_fill: list[str] | None = None) -> DataFrame:
    """Aggregate the child per key, then left-join onto the parent, so nothing fans out.

    Columns in ``zero_fill`` (counts) become 0 where the parent has no child;
    sums stay NULL.
    """
    rolled = child.groupBy(F.col(child_key).alias("_rk")).agg(*aggs)
    out = parent.join(rolled, parent[parent_key] == rolled["_rk"], "left").drop("_rk")
    for c in zero_fill or []:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)))
    return out


def pick_preferred(df: DataFrame, key: str, order: list[Column], keep: list[str]) -> DataFrame:
    """One row per ``key``: the first row by ``order``, with its ``keep`` columns.

    Written as a min-by aggregate, so it combines map-side and needs no sort.
    """
    rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    picked = F.min_by(F.struct(*[F.col(c) for c in keep]), rank)
    return df.groupBy(key).agg(picked.alias("_p")).select(key, *[F.col("_p")[c].alias(c) for c in keep])


def share_of_total(grouped: DataFrame, measure: str, out_col: str) -> DataFrame:
    """Percentage of each group's measure in the grand total; NULL when the total is 0.
    The total is a separate aggregate, so the groups stay distributed."""
    total = grouped.agg(F.sum(measure)).scalar()
    return grouped.withColumn(out_col, F.try_divide(F.col(measure) * 100.0,
                                                    F.when(total != 0, total)))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a map-side partial top-k."""
    return df.orderBy(*order).limit(k)


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Combine one-row frames with distinct column names into one row, without a join."""
    cols: list[str] = []
    for f in frames:
        cols.extend(f.columns)
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f, allowMissingColumns=True)
    return merged.agg(*[F.max(c).alias(c) for c in cols])
