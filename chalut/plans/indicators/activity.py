"""Trips at sea: counts by month, durations, catch per trip and trips active on a date.

A source may repeat a trip id, so trips are counted by distinct id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chalut.functions.bands import Band, band_counts
from chalut.functions.dates import as_date, key_to_date, month_of
from chalut.functions.numbers import ratio
from chalut.functions.text import NOT_GIVEN
from chalut.operators.modelling import top_k
from chalut.plans.indicators import DEFAULT_REF
from chalut.plans.model import Model

# Trip duration bands in days (inclusive).
DURATION_BANDS = [Band("Même jour", 0, 0, True), Band("1 jour", 1, 1, True), Band("2 jours", 2, 2, True),
                  Band("3 jours", 3, 3, True), Band("4 à 6 jours", 4, 6, True), Band("7 jours et plus", 7)]
ACTIVE_TRIP_COLUMNS = ["campagne_id", "capitaine_id", "date_debut", "date_fin", "duree_jours",
                       "jours_mer", "jours_peche"]


def trips_by_month(m: Model) -> DataFrame:
    """Distinct trips per start month, plus a row with month NULL holding the all-time total."""
    t = m.marts.mart_trip_performance
    monthly = (t.where(F.col("date_debut").isNotNull())
                .groupBy(month_of("date_debut").alias("month"))
                .agg(m.wh.count_ids("campagne_id").cast("long").alias("trips")))
    total = t.agg(F.lit(None).cast("date").alias("month"),
                  m.wh.count_ids("campagne_id").cast("long").alias("trips"))
    return monthly.unionByName(total).orderBy(F.col("month").asc_nulls_last())


def trip_duration_stats(m: Model) -> DataFrame:
    """One row: mean and median duration, trips missing a date, reversed trips, all trips."""
    t = m.marts.mart_trip_performance
    d, s, e = F.col("duree_jours"), F.col("date_debut"), F.col("date_fin")
    return t.agg(F.avg(d).cast("double").alias("mean_days"),
                 F.median(d).cast("double").alias("median_days"),
                 F.count_if(s.isNull() | e.isNull()).cast("long").alias("missing_date"),
                 F.count_if(s.isNotNull() & e.isNotNull() & (e < s)).cast("long").alias("reversed"),
                 F.count(F.lit(1)).cast("long").alias("total"))


def trip_duration_bands(m: Model) -> DataFrame:
    """Trips per duration band, dense, in band order."""
    return band_counts(m.marts.mart_trip_performance, "duree_jours", DURATION_BANDS, "trips")


def catch_per_trip_by_year(m: Model) -> DataFrame:
    """Per year: catches, weight, trips and both per trip; trips without catches count."""
    c = (m.marts.mart_trip_catch.where(F.col("annee").isNotNull()).groupBy("annee")
         .agg(F.sum("nombre_captures").cast("long").alias("catches"),
              F.sum(F.coalesce("poids_capture", F.lit(0.0))).alias("weight")))
    t = (m.marts.mart_trip_performance.where(F.col("annee").isNotNull()).groupBy("annee")
         .agg(m.wh.count_ids("campagne_id").cast("long").alias("trips")))
    j = c.join(t, "annee", "full")
    catches = F.coalesce("catches", F.lit(0)).cast("long")
    weight = F.coalesce("weight", F.lit(0.0))
    trips = F.coalesce("trips", F.lit(0)).cast("long")
    return j.select("annee", catches.alias("catches"), weight.alias("weight"), trips.alias("trips"),
                    ratio(catches, trips).alias("catches_per_trip"),
                    ratio(weight, trips).alias("weight_per_trip")).orderBy("annee")


def top_species_in_trips(m: Model, n: int = 10) -> DataFrame:
    """The n species names with the largest catch weight in the trip-species mart."""
    c = m.marts.mart_trip_catch
    g = (c.groupBy(F.coalesce("categorie_nom", F.lit(NOT_GIVEN)).alias("categorie_nom"))
          .agg(F.sum("nombre_captures").cast("long").alias("catches"),
               F.sum(F.coalesce("poids_capture", F.lit(0.0))).alias("weight")))
    top = top_k(g, [F.desc("weight"), F.col("categorie_nom")], n)
    rank = F.row_number().over(Window.orderBy(F.desc("weight"), "categorie_nom"))
    return top.select(rank.cast("int").alias("rank"), "categorie_nom", "catches", "weight")


def active_trips(m: Model, ref: dt.date | str = DEFAULT_REF) -> DataFrame:
    """Trips at sea on ``ref`` (start ≤ ref ≤ end), ordered by start then id."""
    ref = as_date(ref)
    t = m.marts.mart_trip_performance
    r = F.lit(ref)
    return (t.where((F.col("date_debut") <= r) & (F.col("date_fin") >= r))
             .select(*ACTIVE_TRIP_COLUMNS).orderBy("date_debut", "campagne_id"))


def open_trips(m: Model, ref: dt.date | str = DEFAULT_REF) -> DataFrame:
    """One row: trips started by ``ref`` that have no end date."""
    ref = as_date(ref)
    t = m.marts.mart_trip_performance
    return t.agg(F.count_if((F.col("date_debut") <= F.lit(ref)) & F.col("date_fin").isNull())
                 .cast("long").alias("open_trips"))


def rolling_year_activity(m: Model) -> DataFrame:
    """Trips, catch weight and money over the twelve months up to each month, without gaps.

    A trip id that starts in several months counts once in every window: each
    start adds it from its month on, and it leaves after twelve months or at
    its next start, which adds it again. The windows run over monthly totals,
    at most one row for each month of the calendar.
    """
    t = m.wh.fact_trip.where(F.col("temps_debut_key") != -1).withColumn(
        "month", month_of(key_to_date(F.col("temps_debut_key"))))
    measures = {"revenue": "campagne_recette", "cost": "campagne_depense", "profit": "campagne_benefice"}
    money = t.groupBy("month").agg(*[F.sum(c).alias(a) for a, c in measures.items()])
    starts = t.select("campagne_id", "month").distinct()
    again = F.lead("month").over(Window.partitionBy("campagne_id").orderBy("month"))
    stays = starts.select("month", F.least(F.add_months("month", 12), again).alias("until"))
    changes = (stays.select(F.inline(F.array(F.struct("month", F.lit(1).alias("change")),
                                             F.struct(F.col("until").alias("month"), F.lit(-1).alias("change")))))
               .groupBy("month").agg(F.sum("change").alias("change")))
    caught = (m.wh._catch_grain.where(F.col("campagne_id").isNotNull()).groupBy(F.col("campagne_id").alias("_trip"))
              .agg(F.sum("capture_poids_entier_total").alias("weight")))
    first = starts.groupBy("campagne_id").agg(F.min("month").alias("month"))
    weight = (first.join(caught, first["campagne_id"] == caught["_trip"])
              .groupBy("month").agg(F.sum("weight").alias("weight")))
    months = money.agg(F.min("month").alias("a"), F.max("month").alias("b")).select(
        F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month"))
    monthly = months.join(money, "month", "left").join(weight, "month", "left").join(changes, "month", "left")
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    year = Window.orderBy("month").rowsBetween(-11, 0)
    return monthly.select("month", F.sum(F.coalesce("change", F.lit(0))).over(so_far).cast("long").alias("trips"),
                          *[F.sum(F.coalesce(c, F.lit(0.0))).over(year).alias(c)
                            for c in ("weight", *measures)]).orderBy("month")
