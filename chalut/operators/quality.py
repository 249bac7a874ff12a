"""Data-quality checks that return counts as DataFrames.

Every check is an aggregation computed on the executors; only the small table
of violation counts ever reaches the Spark driver, when a load decides whether
to proceed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VIOLATION_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rule", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("violations", T.LongType(), False),
])


def _rows(df: DataFrame, table: str, rule: str, column: str, count: F.Column) -> DataFrame:
    return df.agg(count.cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"), "violations")


def duplicate_keys(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """Key values (non-null) occurring more than once, each counted once."""
    non_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    dups = df.where(non_null).groupBy(*key).count().where(F.col("count") > 1)
    return _rows(dups, table, "duplicate_key", ", ".join(key), F.count(F.lit(1)))


def column_rules(df: DataFrame, table: str, key: list[str],
                 limits: dict[str, int] | None = None) -> DataFrame:
    """NULL keys and over-long texts of one table, in a single pass."""
    limits = {c: n for c, n in (limits or {}).items() if c in df.columns}
    rules = ([("null_key", c, F.count_if(F.col(c).isNull())) for c in key]
             + [("too_long", c, F.count_if(F.length(c) > n)) for c, n in limits.items()])
    agg = df.agg(*[cnt.cast("long").alias(f"r{i}") for i, (_, _, cnt) in enumerate(rules)])
    stacked = agg.select(F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                 F.col(f"r{i}").alias("violations")) for i, (rule, col, _) in enumerate(rules)])))
    return stacked.select(F.lit(table).alias("table_name"), "rule", "column_name", "violations")


def key_use(parent: DataFrame, table: str, key: str, references: list[tuple[DataFrame, str, str]], count_repeated: bool = True) -> DataFrame:
    """Values that a parent's key repeats, and non-null references, given as (child, its name, column), that name no parent row.

    Keys and references meet in one grouping by value, so each id is shuffled once and nothing is sorted for a join.
    """
    uses = [f"_use{i}" for i in range(len(references))]
    rows = parent.select(F.col(key).alias("_id"), F.lit(1).alias("_own"), *[F.lit(0).alias(u) for u in uses])
    for use, (child, _, column) in zip(uses, references):
        named = child.select(F.col(column).alias("_id"), F.lit(0).alias("_own"), *[F.lit(int(u == use)).alias(u) for u in uses])
        rows = rows.unionByName(named)
    by_id = rows.where("_id is not null").groupBy("_id").agg(*[F.sum(c).alias(c) for c in ("_own", *uses)])
    found = {u: (name, "orphan", column, F.coalesce(F.sum(F.when(F.col("_own") == 0, F.col(u))), F.lit(0))) for u, (_, name, column) in zip(uses, references)}
    if count_repeated:
        found["_own"] = (table, "duplicate_key", key, F.count_if(F.col("_own") > 1))
    counts = by_id.agg(*[count.cast("long").alias(c) for c, (*_, count) in found.items()])
    return counts.select(F.inline(F.array(*[F.struct(
        F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), F.col(c).alias("violations"))
        for c, (name, rule, column, _) in found.items()])))


def nested_columns(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame | None:
    """Columns of array, struct, map or variant type: not allowed in a flat table."""
    nested = [f.name for f in schema.fields
              if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))
              or f.dataType.typeName() == "variant"]
    if not nested:
        return None
    return spark.createDataFrame([(table, "nested_column", n, 1) for n in nested], VIOLATION_SCHEMA)


def union_checks(spark: SparkSession, parts: list[DataFrame | None]) -> DataFrame:
    """Stack check results and keep the violated rules only."""
    parts = [p for p in parts if p is not None]
    if not parts:
        return spark.createDataFrame([], VIOLATION_SCHEMA)
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.where(F.col("violations") > 0)


def relation_counts(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                    name: str) -> DataFrame:
    """Non-null, matched and orphan counts of one reference, via a left join to distinct parents."""
    refs = child.select(F.col(column).alias("_ref")).where(F.col("_ref").isNotNull())
    parents = (parent.select(F.col(parent_column).alias("_ref")).where(F.col("_ref").isNotNull())
                     .distinct().withColumn("_hit", F.lit(True)))
    joined = refs.join(parents, "_ref", "left")
    return joined.agg(F.count(F.lit(1)).alias("non_null"),
                      F.count_if(F.col("_hit")).alias("matched")).select(
        F.lit(name).alias("relation"), F.col("non_null").cast("long"),
        F.col("matched").cast("long"),
        (F.col("non_null") - F.col("matched")).cast("long").alias("orphans"))
