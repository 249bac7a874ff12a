"""Entry points: every job as a function of (spark, source folder) returning a DataFrame.

The source folder holds the five fisheries datasets (and the landed pages) as
Parquet, one ``<dataset>.parquet`` per dataset. Jobs that write (staging
loads, layer builds, snapshots, exports) write under a fresh folder inside the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalut.functions.formatting import format_amount, format_day, format_month
from chalut.plans import checks, pipeline
from chalut.plans.indicators import DEFAULT_REF, activity, captains, catches, economy, fleet, kpis, people
from chalut.plans.marts import Marts
from chalut.plans.model import Model
from chalut.plans.warehouse import Warehouse
from chalut.plans.staging import Staging
from chalut.sources import schemas as S
from chalut.sources.export import export_csv
from chalut.sources.raw import read_dataset
from chalut.sources.tables import TableStore
from chalut.session import scratch_dir


def model(spark: SparkSession, source: str) -> Model:
    return Model.from_source(spark, source)


def _staged(spark: SparkSession, source: str, table: str, lengths: list[str] | None = None) -> DataFrame:
    """A staged table as stored; refused (raises) when one of its blocking checks fails."""
    st = Staging.from_source(spark, source)
    st.require_clean([table], lengths)
    return pipeline.stage_table(st, table, TableStore(spark, scratch_dir(spark, "layers")))


# ---- staging -----------------------------------------------------------------

def stage_vessels(spark, source):
    """Vessels staged flat (engine array split off), refused on a blocking violation."""
    return _staged(spark, source, S.VESSELS)


def stage_engines(spark, source):
    """One staged row per vessel engine, carrying the vessel id; refused for NULL or repeated ids, not for long texts."""
    return _staged(spark, source, "navire_moteur", lengths=[])


def stage_licences(spark, source):
    """Licences staged flat (fishery array split off), refused on a blocking violation."""
    return _staged(spark, source, S.LICENCES)


def stage_licence_fisheries(spark, source):
    """One staged row per (licence, specific fishery); refused on a blocking violation."""
    return _staged(spark, source, "carte_pecherie_specifique")


def stage_trips(spark, source):
    """Trips staged flat (expense array split off), refused on a blocking violation."""
    return _staged(spark, source, S.TRIPS)


def stage_trip_expenses(spark, source):
    """One staged row per non-null amount of each trip's expense object; refused when a trip has several objects."""
    st = Staging.from_source(spark, source)
    st.require_single_expenses()
    return pipeline.stage_table(st, "campagne_frais", TableStore(spark, scratch_dir(spark, "layers")))


def stage_catches(spark, source):
    """Catch lines staged flat (zone array split off), refused on a blocking violation."""
    return _staged(spark, source, S.CATCHES)


def stage_catch_zones(spark, source):
    """One staged row per (catch, fishing zone); refused on a blocking violation."""
    return _staged(spark, source, "capture_zone", lengths=["label"])


def stage_grid(spark, source):
    """Grid cells staged with their declared columns; refused on a blocking violation."""
    return _staged(spark, source, S.GRID)


def staging_blocking_checks(spark, source):
    """Every blocking staging violation (table, rule, column, count); empty means the load may proceed."""
    return checks.staging_blocking_checks(Staging.from_source(spark, source))


def relation_statistics(spark, source):
    """Non-null, matched and orphan counts of the eight staging references."""
    return checks.relation_statistics(Staging.from_source(spark, source))


def stage_snapshot(spark, source):
    """Load all staging tables (refusing the load on any violation) and report stored row counts."""
    store = TableStore(spark, scratch_dir(spark, "layers"))
    return pipeline.stage_snapshot(spark, source, store)


def load_count_check(spark, source):
    """Stored staging row counts against the counts implied by the source records."""
    store = TableStore(spark, scratch_dir(spark, "layers"))
    st = Staging.from_source(spark, source)
    st.require_clean()
    store.write_all(st.tables, "staging")
    return checks.load_count_check(st, store.require("staging", S.STAGING_TABLES))


# ---- warehouse ---------------------------------------------------------------

def _wh_table(name):
    def run(spark, source):
        return model(spark, source).table(name)
    owner = Marts if name.startswith("mart_") else Warehouse
    run.__name__ = name
    run.__doc__ = getattr(owner, name).__doc__
    return run


dim_municipality = _wh_table("dim_municipality")
dim_person = _wh_table("dim_person")
dim_licence = _wh_table("dim_licence")
dim_vessel = _wh_table("dim_vessel")
dim_engine = _wh_table("dim_engine")
dim_species = _wh_table("dim_species")
dim_technique = _wh_table("dim_technique")
dim_fishing_zone = _wh_table("dim_fishing_zone")
dim_grid_cell = _wh_table("dim_grid_cell")
dim_fishery = _wh_table("dim_fishery")
dim_calendar = _wh_table("dim_calendar")
fact_licence = _wh_table("fact_licence")
fact_trip = _wh_table("fact_trip")
fact_catch = _wh_table("fact_catch")
fact_expense = _wh_table("fact_expense")
bridge_catch_zone = _wh_table("bridge_catch_zone")
bridge_licence_fishery = _wh_table("bridge_licence_fishery")
mart_trip_performance = _wh_table("mart_trip_performance")
mart_trip_catch = _wh_table("mart_trip_catch")
mart_trip_expense = _wh_table("mart_trip_expense")


def build_warehouse(spark, source):
    """Load staging, rebuild the 17 warehouse tables and report their row counts."""
    store = TableStore(spark, scratch_dir(spark, "layers"))
    pipeline.stage_snapshot(spark, source, store)
    return pipeline.build_warehouse(spark, store)


def build_marts(spark, source):
    """Load staging and the warehouse, rebuild the three trip marts and report their row counts."""
    store = TableStore(spark, scratch_dir(spark, "layers"))
    pipeline.stage_snapshot(spark, source, store)
    pipeline.build_warehouse(spark, store, log_checks=False)
    return pipeline.build_marts(spark, store)


def run_from_layer(spark, source, start: str = "staging"):
    """Run the whole pipeline once, then resume from ``start`` as after a stop."""
    store = TableStore(spark, scratch_dir(spark, "layers"))
    pipeline.stage_snapshot(spark, source, store)
    pipeline.build_warehouse(spark, store, log_checks=False)
    pipeline.build_marts(spark, store, log_checks=False)
    return pipeline.run_from_layer(spark, store, start)


def publish_report(spark, source):
    """Build all layers, then compute the report's tables from them and publish them together."""
    store = TableStore(spark, scratch_dir(spark, "layers"))
    pipeline.stage_snapshot(spark, source, store)
    pipeline.build_warehouse(spark, store, log_checks=False)
    pipeline.build_marts(spark, store, log_checks=False)
    return pipeline.publish_report(spark, store)


def refresh_all_layers(spark, source, ref=DEFAULT_REF):
    """The complete run: staging, warehouse, marts and report rebuilt in one go, each layer replaced whole or not at all."""
    return pipeline.refresh_all_layers(spark, source, TableStore(spark, scratch_dir(spark, "layers")), ref)


def data_fingerprint(spark, source):
    """Short SHA-1 of the row counts of the nine reporting views: a cheap change detector."""
    return pipeline.data_fingerprint(model(spark, source))


# ---- checks ------------------------------------------------------------------

def unknown_rates(spark, source):
    """How often facts and the performance mart fall back to unknown members."""
    return checks.unknown_rates(model(spark, source))


def missed_technique_lookups(spark, source):
    """Catches on the unknown technique although their pair is a real technique row."""
    return checks.missed_technique_lookups(model(spark, source))


def grain_and_weight_checks(spark, source):
    """Repeated person ids in the person dimension and catches whose zone factors miss 1."""
    return checks.grain_and_weight_checks(model(spark, source))


def licence_revenue_reconciliation(spark, source):
    """Licences whose revenue differs from their trips' revenue by more than 1 XPF."""
    return economy.licence_revenue_reconciliation(model(spark, source))


def profit_identity_gaps(spark, source):
    """Trips whose declared profit differs from revenue minus cost by more than 1 XPF."""
    return economy.profit_identity_gaps(model(spark, source))


def layer_reconciliation(spark, source):
    """Mart counts and totals beside those of the warehouse facts they come from."""
    return checks.layer_reconciliation(model(spark, source))


# ---- indicators --------------------------------------------------------------

def _indicator(fn, **params):
    def run(spark, source):
        return fn(model(spark, source), **params)
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


active_licences = _indicator(people.active_licences)
active_captains = _indicator(people.active_captains)
captain_mean_age = _indicator(people.captain_mean_age)
captain_age_bands = _indicator(people.captain_age_bands)
captain_sex_split = _indicator(people.captain_sex_split)
captains_by_municipality = _indicator(people.captains_by_municipality)
active_captains_by_year = _indicator(people.active_captains_by_year)
women_share = _indicator(people.women_share)
captain_experience = _indicator(people.captain_experience)
new_captains = _indicator(people.new_captains)
captain_owner_groups = _indicator(people.captain_owner_groups)
vessel_count = _indicator(fleet.vessel_count)
fleet_age = _indicator(fleet.fleet_age)
vessel_age_decades = _indicator(fleet.vessel_age_decades)
vessel_age_stats = _indicator(fleet.vessel_age_stats)
vessel_motorisation = _indicator(fleet.vessel_motorisation)
vessels_with_engine = _indicator(fleet.vessels_with_engine)
catches_by_month = _indicator(catches.catches_by_month)
undated_catches = _indicator(catches.undated_catches)
catches_by_species = _indicator(catches.catches_by_species)
catches_by_product = _indicator(catches.catches_by_product)
trip_catches_by_zone_month = _indicator(catches.trip_catches_by_zone_month)
catch_per_effort = _indicator(catches.catch_per_effort)
weight_by_zone = _indicator(catches.weight_by_zone)
zoned_catch_share = _indicator(catches.zoned_catch_share)
catch_summary = _indicator(catches.catch_summary)
trips_by_month = _indicator(activity.trips_by_month)
trip_duration_stats = _indicator(activity.trip_duration_stats)
trip_duration_bands = _indicator(activity.trip_duration_bands)
catch_per_trip_by_year = _indicator(activity.catch_per_trip_by_year)
top_species_in_trips = _indicator(activity.top_species_in_trips)
rolling_year_activity = _indicator(activity.rolling_year_activity)
active_trips = _indicator(activity.active_trips)
open_trips = _indicator(activity.open_trips)
finances_by_year = _indicator(economy.finances_by_year)
profit_by_captain_year = _indicator(economy.profit_by_captain_year)
captain_profit_summary = _indicator(economy.captain_profit_summary)
profit_quartiles = _indicator(economy.profit_quartiles)
profit_quartiles_approx = _indicator(economy.profit_quartiles_approx)
trip_profitability = _indicator(economy.trip_profitability)
trip_profit_bands = _indicator(economy.trip_profit_bands)
expenses_by_type = _indicator(economy.expenses_by_type)
expenses_year_type = _indicator(economy.expenses_year_type)
expense_trend_top5 = _indicator(economy.expense_trend_top5)
mean_expense_per_trip = _indicator(economy.mean_expense_per_trip)
mean_expense_by_axis = _indicator(economy.mean_expense_by_axis)
year_to_date_stats = _indicator(economy.year_to_date_stats)
year_on_year_change = _indicator(economy.year_on_year_change)
kpi_themes = _indicator(kpis.kpi_themes)
captain_municipality_history = _indicator(captains.captain_municipality_history)
municipality_activity = _indicator(captains.municipality_activity)
captain_year_statement = _indicator(captains.captain_year_statement)
overlapping_trips = _indicator(captains.overlapping_trips)
licences_without_trips = _indicator(captains.licences_without_trips)


# ---- exports -----------------------------------------------------------------

def export_active_trips_csv(spark, source):
    """Write the trips active on the default reference date as CSV; return those rows."""
    rows = activity.active_trips(model(spark, source))
    export_csv(rows, os.path.join(scratch_dir(spark, "export"), "active_trips.csv"))
    return rows


def format_trip_finances(spark, source):
    """Trip money and dates as display text."""
    t = read_dataset(spark, source, S.TRIPS).where(F.col("campagne_id").isNotNull())
    return t.select("campagne_id", format_day("campagne_date_debut").alias("date_debut"),
                    format_month("campagne_date_debut").alias("mois"),
                    format_amount("campagne_recette").alias("recette"),
                    format_amount("campagne_depense").alias("depense"),
                    format_amount("campagne_benefice").alias("benefice"))
