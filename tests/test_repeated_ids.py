"""Facts keep their grain when a parent id repeats; white space and calendar details."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chalut import queries
from chalut.functions.text import strip_space
from chalut.operators.keys import left_lookup


def test_lookup_takes_one_parent_row(spark):
    """The parent's attributes come from one row, and a NULL key matches none."""
    children = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None)], "id long, parent string")
    parents = spark.createDataFrame([("a", 2, "x"), ("a", 1, "z"), ("b", 5, "y"), (None, 7, "n")], "p string, n long, name string")
    found = left_lookup(children, parents, "parent", "p", "id").select("id", "n", "name").orderBy("id").collect()
    assert [tuple(r) for r in found] == [(1, 1, "z"), (2, 1, "z"), (3, 5, "y"), (4, None, None)]


def test_facts_keep_the_staged_rows(spark, odd_dir):
    """One row per staged trip and catch, although licence and trip ids repeat."""
    for fact, dataset, key in ((queries.fact_trip, "campagne_peche", "campagne_id"), (queries.fact_catch, "capture_peche", "capture_id")):
        staged = spark.read.parquet(f"{odd_dir}/{dataset}.parquet").where(F.col(key).isNotNull())
        assert fact(spark, odd_dir).count() == staged.count()


def test_next_line_is_white_space(spark):
    assert spark.range(1).select(strip_space(F.lit("\u0085 2021 \u0085"))).first()[0] == "2021"


def test_calendar_days(spark, odd_dir):
    """The calendar has each day from 1990 to 2050 once, leap days among them, and the unknown day."""
    days = queries.dim_calendar(spark, odd_dir)
    assert days.count() == (dt.date(2051, 1, 1) - dt.date(1990, 1, 1)).days + 1
