"""Reporting checks over staging, warehouse and marts. They report; they never correct."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalut.functions.dates import key_to_date
from chalut.operators import quality as Q
from chalut.operators.modelling import side_by_side
from chalut.plans.model import Model
from chalut.plans.staging import Staging
from chalut.sources import schemas as S

# The eight staging references: name, child table and column, parent table and column.
RELATIONS = [
    ("pecheur_anonymise.carte_autorisation_navire_id", S.LICENCES, "carte_autorisation_navire_id",
     S.VESSELS, "navire_id"),
    ("navire_moteur.navire_id", "navire_moteur", "navire_id", S.VESSELS, "navire_id"),
    ("carte_pecherie_specifique.carte_id", "carte_pecherie_specifique", "carte_id", S.LICENCES, "carte_id"),
    ("campagne_peche.campagne_carte_id", S.TRIPS, "campagne_carte_id", S.LICENCES, "carte_id"),
    ("campagne_frais.campagne_id", "campagne_frais", "campagne_id", S.TRIPS, "campagne_id"),
    ("campagne_frais.frais_id", "campagne_frais", "frais_id", "frais", "frais_id"),
    ("capture_peche.capture_campagne_id", S.CATCHES, "capture_campagne_id", S.TRIPS, "campagne_id"),
    ("capture_zone.capture_id", "capture_zone", "capture_id", S.CATCHES, "capture_id"),
]
ZONE_WEIGHT_TOLERANCE = 1e-6


def staging_blocking_checks(staging: Staging) -> DataFrame:
    """Every blocking violation of the flattened staging rows, before any refusal."""
    return staging.violations().orderBy("table_name", "rule", "column_name")


def load_count_check(staging: Staging, stored: dict[str, DataFrame]) -> DataFrame:
    """Stored staging row counts against the counts implied by the source records."""
    counts = [stored[t].agg(F.count(F.lit(1)).cast("long").alias("stored"))
              .select(F.lit(t).alias("table_name"), "stored")
              for t in stored if t != "frais"]
    stored_counts = reduce(lambda a, b: a.unionByName(b), counts)
    expected = staging.expected_counts.where(F.col("table_name").isin(list(stored)))
    j = expected.join(stored_counts, "table_name", "full")
    return j.select("table_name", "expected", "stored",
                    F.coalesce(F.col("expected") == F.col("stored"), F.lit(False)).alias("ok"))


def relation_statistics(staging: Staging) -> DataFrame:
    """Non-null, matched and orphan counts for the eight staging references."""
    parts = [Q.relation_counts(staging.table(child), col, staging.table(parent), pcol, name)
             for name, child, col, parent, pcol in RELATIONS]
    return reduce(lambda a, b: a.unionByName(b), parts)


def unknown_rates(m: Model) -> DataFrame:
    """How often facts and the performance mart fall back to unknown members.

    The mart has one row per trip with its captain and start year, so these are counted without summing up its catches.
    """
    t = m.wh.fact_trip.agg(
        F.count_if(F.col("carte_id").isNull()).alias("trip_licence"),
        F.count_if(F.col("temps_debut_key") == -1).alias("trip_start"),
        F.count(F.lit(1)).alias("_trips"))
    c = m.wh._catch_grain.agg(
        F.count_if(F.col("species_code").isNull()).alias("catch_species"),
        F.count_if(F.col("unknown_technique")).alias("catch_technique"),
        F.count(F.lit(1)).alias("_catches"))
    p = m.wh._trip_base.agg(
        F.count_if(F.col("capitaine_id").isNull()).alias("mart_no_captain"),
        F.count_if(key_to_date(F.col("temps_debut_key")).isNull()).alias("mart_no_year"),
        F.count(F.lit(1)).alias("_mart"))
    row = side_by_side(t, c, p)
    checks = [("trip_licence", "_trips"), ("trip_start", "_trips"), ("catch_species", "_catches"),
              ("catch_technique", "_catches"), ("mart_no_captain", "_mart"), ("mart_no_year", "_mart")]
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(name).cast("long").alias("unknown"),
                 F.col(total).cast("long").alias("total")) for name, total in checks])))


def missed_technique_lookups(m: Model) -> DataFrame:
    """Catches on the unknown technique although their pair is a real technique row."""
    unknown = m.wh.fact_catch.where("unknown_technique").select(
        F.col("technique").alias("t"), F.col("transformation").alias("p"))
    real = m.wh.dim_technique.where(~F.col("unknown")).select(
        F.col("technique").alias("_t"), F.col("transformation").alias("_p"))
    hit = unknown.join(real, unknown["t"].eqNullSafe(real["_t"]) & unknown["p"].eqNullSafe(real["_p"]),
                       "left_semi")
    return hit.agg(F.count(F.lit(1)).cast("long").alias("missed"))


def grain_and_weight_checks(m: Model) -> DataFrame:
    """Repeated person ids in the person dimension; catches whose zone factors miss 1."""
    p = (m.wh.dim_person.where(F.col("personne_id").isNotNull()).groupBy("personne_id").count()
         .where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("person_grain")))
    w = (m.wh.bridge_catch_zone.groupBy("capture_id").agg(F.sum("facteur").alias("_s"))
         .where(F.abs(F.col("_s") - 1.0) > ZONE_WEIGHT_TOLERANCE)
         .agg(F.count(F.lit(1)).alias("zone_weights")))
    row = side_by_side(p, w)
    return row.select(F.inline(F.array(
        F.struct(F.lit("person_grain").alias("check_name"),
                 F.col("person_grain").cast("long").alias("violations")),
        F.struct(F.lit("zone_weights").alias("check_name"),
                 F.col("zone_weights").cast("long").alias("violations")))))


def layer_reconciliation(m: Model) -> DataFrame:
    """Counts and totals of the marts beside those of the warehouse facts they come from."""
    perf = m.marts.mart_trip_performance.agg(
        F.count(F.lit(1)).alias("m_trips"), F.sum("campagne_recette").alias("m_revenue"),
        F.sum("poids_capture_total").alias("m_weight"))
    exp_m = m.marts.mart_trip_expense.agg(F.count(F.lit(1)).alias("m_expenses"),
                                          F.sum("montant").alias("m_expense_amount"))
    catch_m = m.marts.mart_trip_catch.agg(F.sum("nombre_captures").alias("m_catches"))
    trip_w = m.wh.fact_trip.agg(F.count(F.lit(1)).alias("w_trips"),
                                F.sum("campagne_recette").alias("w_revenue"))
    exp_w = m.wh.fact_expense.agg(F.count(F.lit(1)).alias("w_expenses"),
                                  F.sum("montant").alias("w_expense_amount"))
    catch_w = m.wh._catch_grain.agg(
        F.count_if(F.col("campagne_id").isNotNull()).alias("w_catches"),
        F.sum("capture_poids_entier_total").alias("w_weight"))
    row = side_by_side(perf, exp_m, catch_m, trip_w, exp_w, catch_w)
    names = ["trips", "expenses", "catches", "expense_amount", "revenue", "weight"]
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(f"m_{n}").cast("double").alias("mart_value"),
                 F.col(f"w_{n}").cast("double").alias("warehouse_value")) for n in names])))
