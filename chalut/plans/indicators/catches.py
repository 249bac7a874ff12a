"""What is caught: catches by month, species, product and zone, and headline figures.

A source may repeat a catch id, so catches are counted by distinct id while
every row adds its own weight and value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalut.functions.dates import key_to_date, month_of
from chalut.functions.numbers import pct, ratio
from chalut.operators.modelling import share_of_total, side_by_side
from chalut.plans.model import Model
from chalut.plans.warehouse import UNKNOWN_F, UNKNOWN_M, UNKNOWN_ZONE

AXES = ("categorie_nom", "produit")
NO_LABEL = "\u2013"


def catches_by_month(m: Model) -> DataFrame:
    """Catches, weight and quantity per month of the trip start, for dated catches."""
    c = m.wh.fact_catch.where(F.col("temps_key") != -1)
    return (c.groupBy(month_of(key_to_date(F.col("temps_key"))).alias("month"))
             .agg(m.wh.count_ids("capture_id").cast("long").alias("catches"),
                  F.coalesce(F.sum("capture_poids_entier_total"), F.lit(0.0)).alias("weight"),
                  F.coalesce(F.sum("capture_nombre"), F.lit(0.0)).alias("quantity"))
             .orderBy("month"))


def undated_catches(m: Model) -> DataFrame:
    """One row: catch lines without a usable trip start date."""
    return m.wh.fact_catch.agg(F.count_if(F.col("temps_key") == -1).cast("long").alias("undated"))


def _species_labels(m: Model, axis: str) -> DataFrame:
    """Catch grain with the species name or product label of its species row."""
    if axis not in AXES:
        raise ValueError(f"axis must be one of {AXES}")
    c = m.wh._catch_grain
    unknown = F.col("species_code").isNull()
    if axis == "produit":
        label = F.when(unknown, F.lit(UNKNOWN_M)).otherwise(F.col("species_product"))
        return c.select("capture_id", "capture_poids_entier_total", "capture_valeurxpf",
                        F.coalesce(label, F.lit(UNKNOWN_F)).alias("label"))
    sp = m.wh.dim_species.where(F.col("categorie_code").isNotNull()).select(
        F.col("categorie_code").alias("_code"), F.col("produit").alias("_produit"),
        F.col("categorie_nom").alias("_nom"))
    j = c.join(sp, (c["species_code"] == sp["_code"])
               & c["species_product"].eqNullSafe(sp["_produit"]), "left")
    label = F.when(unknown, F.lit(UNKNOWN_F)).otherwise(F.col("_nom"))
    return j.select("capture_id", "capture_poids_entier_total", "capture_valeurxpf",
                    F.coalesce(label, F.lit(UNKNOWN_F)).alias("label"))


def catches_by_species(m: Model, axis: str = "categorie_nom") -> DataFrame:
    """Weight, catches, value and weight share per species name (or product), heaviest first."""
    rows = _species_labels(m, axis)
    g = rows.groupBy("label").agg(
        F.coalesce(F.sum("capture_poids_entier_total"), F.lit(0.0)).alias("weight"),
        m.wh.count_ids("capture_id").cast("long").alias("catches"),
        F.coalesce(F.sum("capture_valeurxpf"), F.lit(0.0)).alias("value"))
    return share_of_total(g, "weight", "weight_pct").orderBy(F.desc("weight"), "label")


def catches_by_product(m: Model) -> DataFrame:
    """Weight, catches, value and weight share per product, heaviest first."""
    return catches_by_species(m, "produit")


def _zone_labels(m: Model) -> DataFrame:
    return m.wh.dim_fishing_zone.where(F.col("zone_peche_id").isNotNull()).select(
        F.col("zone_peche_id").alias("_z"), F.col("label").alias("_label"))


def _per_label(shares: DataFrame, labels: DataFrame, by: list[str]) -> DataFrame:
    """Weight and distinct catches per zone label and ``by`` from rows (capture_id, zone_peche_id, _w)."""
    j = shares.join(labels, shares["zone_peche_id"] == labels["_z"], "left")
    label = F.coalesce("_label", F.lit(UNKNOWN_ZONE))
    per_catch = j.groupBy(label.alias("label"), *by, "capture_id").agg(F.sum("_w").alias("_w"))
    return per_catch.groupBy("label", *by).agg(F.sum("_w").alias("weight"),
                                               F.count(F.lit(1)).cast("long").alias("catches"))


def weight_by_zone(m: Model) -> DataFrame:
    """Catch weight split evenly over a catch's zones, per zone label, so a multi-zone catch counts once.

    Zones and weights meet in one grouping by catch id, without a join. Where catch ids
    are unique, the bridge has each catch's number of zones, and its weight is looked up.
    """
    if m.wh.unique_ids:
        caught = m.wh._catch_grain.select("capture_id", F.coalesce("capture_poids_entier_total", F.lit(0.0)).alias("_w"))
        shares = m.wh.bridge_catch_zone.join(caught, "capture_id").select("capture_id", "zone_peche_id", (F.col("_w") / F.col("nb_zones")).alias("_w"))
        return _per_label(shares, _zone_labels(m), []).orderBy(F.desc("weight"), "label")
    zones = m.wh.zone_links.select("capture_id", "zone_peche_id", F.lit(None).cast("double").alias("_w"))
    weights = m.wh._catch_grain.select("capture_id", F.lit(None).cast("string").alias("zone_peche_id"),
                                       F.col("capture_poids_entier_total").alias("_w"))
    caught = zones.unionByName(weights).groupBy("capture_id").agg(
        F.collect_set("zone_peche_id").alias("_zones"), F.coalesce(F.sum("_w"), F.lit(0.0)).alias("_w"))
    shares = caught.select("capture_id", F.explode("_zones").alias("zone_peche_id"),
                           (F.col("_w") / F.array_size("_zones")).alias("_w"))
    return _per_label(shares, _zone_labels(m), []).orderBy(F.desc("weight"), "label")


def trip_catches_by_zone_month(m: Model) -> DataFrame:
    """Allocated catch weight per zone label and start month of the trip; undated catches have month NULL."""
    start = F.when(F.col("temps_key") != -1, key_to_date(F.col("temps_key")))
    dated = m.wh.fact_catch.select(F.col("capture_id").alias("_c"), "capture_poids_entier_total",
                                   month_of(start).alias("month"))
    b = m.wh.bridge_catch_zone
    allocated = F.col("facteur") * F.coalesce("capture_poids_entier_total", F.lit(0.0))
    shares = b.join(dated, b["capture_id"] == dated["_c"], "left").select(
        "capture_id", "zone_peche_id", "month", allocated.alias("_w"))
    return _per_label(shares, _zone_labels(m), ["month"])


def catch_per_effort(m: Model) -> DataFrame:
    """Catch weight per fishing day for each species category and year of the trip's start.

    Only trips with a calendar start and fishing days count. Catches are summed
    per trip and category first, so each trip's days enter a group once.
    """
    t = m.wh.fact_trip.where((F.col("temps_debut_key") != -1) & (F.col("campagne_jours_peche") > 0))
    # Of repeated trip ids, the row with the earliest start stands for the trip, then the one with most days.
    first = F.min(F.struct("temps_debut_key", (-F.col("campagne_jours_peche")).alias("days")))
    t = t.groupBy(F.col("campagne_id").alias("_trip")).agg(first.alias("_first"))
    c = (m.wh._catch_grain.where(F.col("species_code").isNotNull() & F.col("campagne_id").isNotNull())
         .groupBy("campagne_id", "species_code")
         .agg(F.coalesce(F.sum("capture_poids_entier_total"), F.lit(0.0)).alias("_weight")))
    year = F.year(key_to_date(F.col("_first.temps_debut_key")))
    g = (c.join(t, c["campagne_id"] == t["_trip"])
          .groupBy(F.col("species_code").alias("categorie_code"), year.alias("annee"))
          .agg(F.count(F.lit(1)).cast("long").alias("trips"), F.sum(-F.col("_first.days")).alias("fishing_days"),
               F.sum("_weight").alias("weight")))
    return g.withColumn("weight_per_day", ratio(F.col("weight"), F.col("fishing_days")))


def zoned_catch_share(m: Model) -> DataFrame:
    """One row: percentage of catch lines having at least one fishing zone."""
    zoned = m.wh.zoned_catches.agg(F.count(F.lit(1)).alias("_zoned"))
    allc = m.wh._catch_grain.agg(m.wh.count_ids("capture_id").alias("_all"))
    both = side_by_side(zoned, allc)
    return both.select(pct(F.col("_zoned"), F.col("_all")).alias("pct"))


def _first(df: DataFrame, prefix: str) -> DataFrame:
    """Label and weight share of the heaviest row (smallest label on ties), plus the row count."""
    return df.agg(
        F.min_by(F.col("label"), F.struct(-F.col("weight"), F.col("label"))).alias(f"{prefix}_label"),
        F.min_by(F.col("weight_pct") if "weight_pct" in df.columns else F.lit(None).cast("double"),
                 F.struct(-F.col("weight"), F.col("label"))).alias(f"{prefix}_pct"),
        F.count(F.lit(1)).cast("long").alias(f"{prefix}_n"))


def catch_summary(m: Model) -> DataFrame:
    """One row of headline catch figures."""
    c = m.wh._catch_grain
    totals = c.agg(
        m.wh.count_ids("capture_id").cast("long").alias("catches"),
        F.coalesce(F.sum("capture_poids_entier_total"), F.lit(0.0)).alias("weight"),
        F.coalesce(F.sum("capture_valeurxpf"), F.lit(0.0)).alias("value"),
        F.avg("capture_poids_entier_total").alias("mean_weight"))
    species = _first(catches_by_species(m).where(F.col("label") != UNKNOWN_F), "sp")
    zones = _first(weight_by_zone(m), "zn")
    row = side_by_side(totals, species, zones)
    return row.select(
        "catches", "weight", "value", ratio(F.col("value"), F.col("weight")).alias("price"),
        "mean_weight", F.col("sp_n").alias("species"),
        F.coalesce("sp_label", F.lit(NO_LABEL)).alias("top_species"),
        F.col("sp_pct").alias("top_species_pct"),
        F.coalesce("zn_label", F.lit(NO_LABEL)).alias("top_zone"), F.col("zn_n").alias("zones"))
