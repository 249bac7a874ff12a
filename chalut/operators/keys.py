"""Surrogate keys, unknown members and dimension lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = -1
RANGE_CHARACTERS = 2


def dense_keys(df: DataFrame, key_col: str, order_cols: list[str]) -> DataFrame:
    """Number rows 1..n in ascending order of ``order_cols`` (NULLs first), the first of which is a text.

    Rows are dealt into ranges by how that text begins. A range numbers its own rows
    and adds the sizes of all ranges before it, so no task sees every row.
    """
    beginning = F.coalesce(F.left(order_cols[0], F.lit(RANGE_CHARACTERS)), F.lit(""))
    ranges = df.groupBy(beginning.alias("range")).agg(F.count(F.lit(1)).alias("size")).agg(F.collect_list(F.struct("range", "size"))).scalar()
    earlier = F.filter("_ranges", lambda r: r["range"] < beginning)
    offset = F.aggregate(earlier, F.lit(0).cast("long"), lambda total, r: total + r["size"])
    own = Window.partitionBy(beginning).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    return df.withColumn("_ranges", ranges).withColumn(key_col, offset + F.row_number().over(own)).drop("_ranges")


def distinct_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Positive distinct keys without a global sort, for dimensions that grow with the data.

    The keys depend on partition layout, so apply this right before a layer is
    written and read the written table afterwards: that fixes the keys for the run.
    """
    return df.withColumn(key_col, F.monotonically_increasing_id() + F.lit(1))


def with_unknown_member(dim: DataFrame, values: dict[str, object],
                        key_col: str | None = None) -> DataFrame:
    """Append the unknown member row: ``values`` for the given columns, NULL elsewhere."""
    spark = dim.sparkSession
    row = {**values}
    if key_col:
        row[key_col] = UNKNOWN
    cols = []
    for f in dim.schema.fields:
        v = row.get(f.name)
        cols.append(F.lit(v).cast(f.dataType).alias(f.name))
    unknown = spark.range(1).select(*cols)
    return dim.unionByName(unknown)


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per value of ``key``: the smallest by its other columns in their order, all taken from the same row."""
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.min(F.struct(*others)).alias("_row")).select(key, *(F.col(f"_row.{c}").alias(c) for c in others))


def left_lookup(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                spread_by: str, unique: bool = False) -> DataFrame:
    """Left join ``left[left_key] == right[right_key]`` that keeps NULL keys off one partition.

    Rows whose key is NULL can never match, yet a plain hash join sends them
    all to the same shuffle partition. Here their join value is replaced by a
    value built from the row's own ``spread_by`` column, which spreads them
    over all partitions; the extra NULL test guarantees such rows never match.
    A key that ``right`` repeats counts once, so ``left`` keeps its number of rows;
    ``unique`` says that it repeats none, which saves looking for them.
    """
    if not unique:
        right = one_per_key(right, right_key)
    key = F.col(left_key)
    spread = F.coalesce(key, F.concat(F.lit("\u0000"), F.col(spread_by).cast("string")))
    return left.join(right, (spread == right[right_key]) & key.isNotNull(), "left")
