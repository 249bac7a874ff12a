"""Exact distributed quantiles agree with brute force."""

from __future__ import annotations

import math
import random

import pytest

from chalut.operators.quantiles import exact_quantiles


def brute(values, p):
    values = sorted(values)
    pos = p * (len(values) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return values[lo] + (values[hi] - values[lo]) * (pos - lo)


@pytest.mark.parametrize("ranges", [2, 10, 64])
def test_grouped_quantiles(spark, ranges):
    rng = random.Random(7)
    rows = []
    for _ in range(30000):
        # One hot group holds most rows; values repeat (ties) and some are NULL.
        g = "hot" if rng.random() < 0.7 else rng.choice(["a", "b", "c"])
        v = None if rng.random() < 0.03 else float(rng.randint(-500, 500)) / 4
        rows.append((g, v))
    rows += [("single", 3.5), ("pair", 1.0), ("pair", 2.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r.g: r for r in exact_quantiles(df, "v", probs, ["g"], ranges=ranges).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g].n == len(values)
        for i, p in enumerate(probs):
            assert got[g][f"q{i}"] == pytest.approx(brute(values, p)), (g, p)


def test_global_quantile_and_empty_input(spark):
    df = spark.createDataFrame([(float(i % 97),) for i in range(5000)], "v double")
    row = exact_quantiles(df, "v", [0.5, 0.99], ranges=50).collect()[0]
    values = [float(i % 97) for i in range(5000)]
    assert row.q0 == pytest.approx(brute(values, 0.5)) and row.q1 == pytest.approx(brute(values, 0.99))
    empty = spark.createDataFrame([(None,)], "v double")
    assert exact_quantiles(empty, "v", [0.5]).collect()[0].q0 is None
