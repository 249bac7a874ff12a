"""Generic operators: salted lookups, unknown members, preferred rows, one-row combinations."""

from __future__ import annotations

from pyspark.sql import functions as F

from chalut.functions.bands import Band, band_counts
from chalut.operators.keys import dense_keys, left_lookup, with_unknown_member
from chalut.operators.modelling import pick_preferred, side_by_side


def test_left_lookup_never_matches_null_keys(spark):
    left = spark.createDataFrame([("a", "k1"), ("b", None), ("c", None)], "id string, key string")
    # The right side holds the exact value a salted NULL key of row 'b' would take.
    right = spark.createDataFrame([("k1", 1), ("\u0000b", 2)], "rkey string, v int")
    got = sorted((r.id, r.v) for r in left_lookup(left, right, "key", "rkey", "id").collect())
    assert got == [("a", 1), ("b", None), ("c", None)]


def test_left_lookup_spreads_null_keys(spark):
    left = spark.range(4000).select(F.col("id").cast("string").alias("id"), F.lit(None).cast("string").alias("key"))
    right = spark.createDataFrame([("x", 1)], "rkey string, v int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = left_lookup(left, right, "key", "rkey", "id")
        sizes = joined.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(r["count"] for r in sizes) == 4000
    assert len(sizes) > 1 and max(r["count"] for r in sizes) < 4000


def test_unknown_member_and_dense_keys(spark):
    dim = spark.createDataFrame([("b",), ("a",)], "name string")
    keyed = with_unknown_member(dense_keys(dim, "k", ["name"]), {"name": "?"}, key_col="k")
    assert sorted((r.k, r.name) for r in keyed.collect()) == [(-1, "?"), (1, "a"), (2, "b")]


def test_pick_preferred_and_side_by_side(spark):
    df = spark.createDataFrame([("v", "E2", 0, "x"), ("v", "E1", 0, "y"), ("v", "E0", 1, "z")],
                               "g string, id string, prio int, brand string")
    got = pick_preferred(df, "g", [F.col("prio"), F.col("id")], ["brand"]).collect()
    assert [tuple(r) for r in got] == [("v", "y")]
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([], "y string")
    assert [tuple(r) for r in side_by_side(a, b).collect()] == [(1, None)]


def test_band_counts_dense(spark):
    df = spark.createDataFrame([(0,), (5,), (None,), (12,)], "v int")
    bands = [Band("low", 0, 4, True), Band("mid", 5, 9, True), Band("high", 10)]
    got = [tuple(r) for r in band_counts(df, "v", bands, "n", null_label="none").collect()]
    assert got == [(1, "low", 1), (2, "mid", 1), (3, "high", 1), (4, "none", 1)]


def test_dense_keys_follow_the_order(spark):
    names = [None, "", "a", "ab", "abc", "abd", "ab", "b", "Nouméa", "Noumea", "éa", "zz", "\u00e9"]
    keyed = dense_keys(spark.createDataFrame([(n,) for n in names], "name string").repartition(5), "key", ["name"])
    got = [(r.key, r.name) for r in keyed.orderBy("key").collect()]
    assert got == list(enumerate(sorted(names, key=lambda n: (n is not None, (n or "").encode())), 1))
    assert "Window [row_number() windowspecdefinition(name" not in keyed._jdf.queryExecution().toString()
