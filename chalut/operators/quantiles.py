"""Exact quantiles without holding a whole group, or its ties, in one task.

Spark's exact ``percentile`` merges every distinct value of a group in a single
task. Here equal values are counted first. The distinct values of a group are
then cut into ranges of about equal length, at bounds taken from a mergeable
sketch; summed counts tell how many values lie before each range, and only
the ranges that hold a wanted rank are sorted. The sketch decides how even the
ranges are, never the result. Quantile p of n sorted values is the linear
interpolation at 0-based position p·(n − 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 64


def exact_quantiles(df: DataFrame, value: str, probs: list[float], by: list[str] | None = None,
                    ranges: int = RANGES, prefix: str = "q") -> DataFrame:
    """Per group of ``by`` (or overall): n and the exact quantiles ``prefix0``, ``prefix1``, ...

    NULL values are ignored. A group without a value is left out; overall,
    NULL quantiles are returned when there is no value. Groups are matched by
    equality, so ``by`` must not be NULL.
    """
    by = list(by or [])
    counts = (df.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("double").alias("_v"))
              .agg(F.count(F.lit(1)).alias("_count")))
    bounds = counts.groupBy(*by).agg(
        F.percentile_approx("_v", [i / ranges for i in range(1, ranges)], 10 * ranges).alias("_bounds"))
    # The overall bounds are one row, read as a scalar instead of joined.
    placed = counts.join(bounds, by) if by else counts.withColumn("_bounds", bounds.scalar())
    placed = placed.withColumn("_range", F.size(F.filter("_bounds", lambda b: b < F.col("_v")))).drop("_bounds")

    whole = Window.partitionBy(*by)
    before = F.coalesce(F.sum("_size").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = (placed.groupBy(*by, "_range").agg(F.sum("_count").alias("_size"))
              .withColumns({"_before": before, "_n": F.sum("_size").over(whole)}))
    positions = [F.lit(p) * (F.col("_n") - 1) for p in probs]
    ranks = F.array(*[rank(p) for p in positions for rank in (F.floor, F.ceil)])
    wanted = totals.where(F.exists(ranks, lambda k: (k >= F.col("_before")) & (k < F.col("_before") + F.col("_size"))))

    in_range = Window.partitionBy(*by, "_range").orderBy("_v")
    after = F.col("_before") + F.sum("_count").over(in_range)
    rows = (placed.join(wanted.drop("_size"), [*by, "_range"])
            .withColumn("_after", after).withColumn("_first", F.col("_after") - F.col("_count")))

    def at(rank: F.Column) -> F.Column:
        return F.max(F.when((rank >= F.col("_first")) & (rank < F.col("_after")), F.col("_v")))

    found = rows.groupBy(*by).agg(
        F.max("_n").cast("long").alias("n"),
        *[at(F.floor(p)).alias(f"_low{i}") for i, p in enumerate(positions)],
        *[at(F.ceil(p)).alias(f"_high{i}") for i, p in enumerate(positions)])
    outs = []
    for i, p in enumerate(probs):
        position, low = F.lit(p) * (F.col("n") - 1), F.col(f"_low{i}")
        outs.append((low + (F.col(f"_high{i}") - low) * (position - F.floor(position))).alias(f"{prefix}{i}"))
    return found.select(*by, "n", *outs)
