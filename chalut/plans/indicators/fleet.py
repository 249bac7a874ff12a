"""The fleet: vessel counts, ages and motorisation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalut.functions.dates import as_date
from chalut.functions.numbers import pct
from chalut.plans.indicators import DEFAULT_REF
from chalut.plans.model import Model

# Oldest build year considered plausible.
FIRST_BUILD_YEAR = 1950
MOTORISATION = ["Un moteur", "Deux moteurs ou plus", "Motorisation non renseignée"]


def _known_vessels(m: Model) -> DataFrame:
    return m.wh.dim_vessel.where(F.col("navire_id").isNotNull())


def vessel_count(m: Model) -> DataFrame:
    """One row: the number of distinct known vessels."""
    return _known_vessels(m).agg(F.count_distinct("navire_id").cast("long").alias("vessels"))


def _ages(m: Model, ref: dt.date) -> DataFrame:
    y = F.col("annee_construction")
    kept = y.between(FIRST_BUILD_YEAR, ref.year)
    return _known_vessels(m).select(
        F.when(kept, F.lit(ref.year) - y).alias("age"),
        y.isNull().alias("missing"), (y.isNotNull() & ~kept).alias("rejected"))


def fleet_age(m: Model, ref: dt.date | str = DEFAULT_REF) -> DataFrame:
    """One row: mean age over plausible build years, and counts kept, missing and rejected."""
    ref = as_date(ref)
    a = _ages(m, ref)
    return a.agg(F.avg("age").cast("double").alias("mean_age"),
                 F.count("age").cast("long").alias("kept"),
                 F.count_if("missing").cast("long").alias("missing"),
                 F.count_if("rejected").cast("long").alias("rejected"))


def vessel_age_decades(m: Model, ref: dt.date | str = DEFAULT_REF) -> DataFrame:
    """Kept vessels per ten-year age band, dense from 0 up to the oldest vessel's band."""
    ref = as_date(ref)
    a = _ages(m, ref).where(F.col("age").isNotNull()).select(F.floor(F.col("age") / 10).cast("int").alias("k"))
    counts = a.groupBy("k").agg(F.count(F.lit(1)).cast("long").alias("vessels"))
    top = a.agg(F.coalesce(F.max("k"), F.lit(0)).alias("top"))
    bands = top.select(F.explode(F.sequence(F.lit(0), F.col("top"))).alias("k"))
    out = bands.join(counts, "k", "left")
    return out.select(
        F.col("k").alias("ordinal"),
        F.format_string("%d à %d ans", F.col("k") * 10, F.col("k") * 10 + 9).alias("band"),
        F.coalesce("vessels", F.lit(0)).cast("long").alias("vessels")).orderBy("ordinal")


def vessel_age_stats(m: Model, ref: dt.date | str = DEFAULT_REF) -> DataFrame:
    """One row: median age of kept vessels and the percentage aged 30 or more."""
    ref = as_date(ref)
    a = _ages(m, ref).where(F.col("age").isNotNull())
    return a.agg(F.median("age").cast("double").alias("median_age"),
                 pct(F.count_if(F.col("age") >= 30), F.count(F.lit(1))).alias("pct_30_plus"))


def vessel_motorisation(m: Model) -> DataFrame:
    """Known vessels with one engine, several, or none recorded, with shares of all vessels."""
    v = _known_vessels(m)
    n = F.col("nb_moteurs")
    conds = [n == 1, n >= 2, n == 0]
    agg = v.agg(F.count_distinct("navire_id").alias("_all"),
                *[F.count_distinct(F.when(c, F.col("navire_id"))).alias(f"g{i}")
                  for i, c in enumerate(conds)])
    rows = agg.select("_all", F.inline(F.array(*[
        F.struct(F.lit(lab).alias("motorisation"), F.col(f"g{i}").cast("long").alias("vessels"))
        for i, lab in enumerate(MOTORISATION)])))
    return rows.select("motorisation", "vessels", pct(F.col("vessels"), F.col("_all")).alias("share_pct"))


def vessels_with_engine(m: Model) -> DataFrame:
    """One row: distinct vessels carrying at least one recorded engine."""
    e = m.wh.dim_engine.where(F.col("navire_id").isNotNull())
    return e.agg(F.count_distinct("navire_id").cast("long").alias("vessels"))
