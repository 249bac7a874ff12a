"""The headline figures of the report in one table.

Rows are (theme, code, label, value, text, unit, change): ``code`` is the job that
has the figure in full and ``label`` its column there. ``value`` is the figure as a
number, ``text`` its display form in French notation (or the name it reports), and
``change`` the percentage change against the same date one year earlier, for the
figures that the report compares.

All figures over one table are declared together and computed in one pass, so the
number of scans does not grow with the number of figures.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalut.functions.dates import age_years, as_date, same_day_years_before
from chalut.functions.formatting import MISSING, format_amount
from chalut.functions.numbers import pct, ratio, variation
from chalut.functions.text import NOT_GIVEN_F, clean_text, is_woman, strip_space
from chalut.operators.fused import fused
from chalut.operators.modelling import side_by_side
from chalut.operators.quantiles import exact_quantiles
from chalut.plans.indicators import DEFAULT_REF, economy, fleet, people
from chalut.plans.model import Model
from chalut.plans.warehouse import UNKNOWN_F

THEMES = ["people", "fleet", "catches", "activity", "economy"]


def _ever(condition: Column) -> Column:
    return F.coalesce(F.bool_or(condition), F.lit(False))


def _people(m: Model, ref: dt.date, before: dt.date) -> DataFrame:
    """Figures over captains, from one pass over the licences: each names its captain and its owner."""
    captain, owner, active = F.col("capitaine_id"), F.col("patron_pecheur_id"), people._is_active(ref)
    free_year = F.when(F.col("carte_autorisation_statut").isNull(), strip_space("carte_annee"))
    as_captain = {"person": captain, "birth": F.col("capitaine_date_naissance"), "sex": F.col("capitaine_sexe"), "active": active,
                  "earlier": people._is_active(before), "year": free_year, "commune": F.when(active, clean_text("capitaine_commune")),
                  "own": active & (owner == captain), "other": active & (owner != captain), "unowned": active & owner.isNull()}
    as_owner = {"person": owner, "birth": F.col("patron_pecheur_date_naissance"), "sex": F.col("patron_pecheur_sexe")}
    flags = ("active", "earlier", "own", "other", "unowned")
    nothing = {c: F.lit(None).cast("boolean" if c in flags else "string") for c in as_captain if c not in as_owner}
    roles = m.staging.licences.select(F.inline(F.array(*[F.struct(*[c.alias(n) for n, c in role.items()]) for role in (as_captain, as_owner | nothing)])))
    facts = {c: _ever(F.col(c)) for c in flags} | {"birth": F.max("birth"), "sex": F.max("sex"), "years": F.collect_set("year"), "communes": F.collect_set("commune")}
    here, year = F.col("active"), F.lit(people._year_text(ref))
    communes = F.array_distinct(F.flatten(F.collect_set("communes")))
    figures = {"active_captains": F.count_if(here), "earlier_captains": F.count_if("earlier"),
               "mean_age": F.avg(F.when(here & (F.col("birth") <= F.lit(ref)), age_years(F.col("birth"), F.lit(ref)))),
               "women": pct(F.count_if(here & is_woman("sex")), F.count_if(here)),
               "communes": F.array_size(F.array_remove(communes, NOT_GIVEN_F)),
               "mean_years": F.avg(F.when(here, F.array_size(F.filter("years", lambda y: y <= year)))),
               "new_captains": F.count_if(here & (F.array_min("years") == year)),
               **{c: F.count_if(c) for c in ("own", "other", "unowned")}}
    return fused(roles.where("person is not null"), "person", facts, figures)


def _vessels(m: Model, ref: dt.date) -> DataFrame:
    """Figures over known vessels; ages are those of plausible build years."""
    built, engines, vessel = F.col("annee_construction"), F.col("nb_moteurs"), F.col("navire_id")
    age = F.when(built.between(fleet.FIRST_BUILD_YEAR, ref.year), F.lit(ref.year) - built)
    return m.wh.dim_vessel.where(vessel.isNotNull()).agg(
        F.count_distinct(vessel).alias("vessels"), F.avg(age).alias("fleet_age"), F.median(age).alias("median_vessel_age"),
        pct(F.count_if(age >= 30), F.count(age)).alias("old_vessels"),
        *[F.count_distinct(F.when(c, vessel)).alias(n) for n, c in (("one_engine", engines == 1), ("more_engines", engines >= 2), ("no_engine", engines == 0))])


def _located(m: Model) -> DataFrame:
    """Distinct catches, and the share of them that has a zone."""
    if m.wh.unique_ids:
        # A catch with n zones has n rows in the bridge.
        zoned = m.wh.bridge_catch_zone.groupBy("nb_zones").count().agg(F.sum(F.col("count") / F.col("nb_zones")).alias("_zoned"))
        return side_by_side(m.wh._catch_grain.agg(F.count("capture_id").alias("catches")), zoned).select("catches", pct(F.coalesce("_zoned", F.lit(0.0)), F.col("catches")).alias("zoned"))
    rows = m.wh._catch_grain.select("capture_id", F.lit(True).alias("caught")).unionByName(
        m.wh.zone_links.select("capture_id", F.lit(False).alias("caught")))
    return fused(rows.where("capture_id is not null"), "capture_id", {"caught": F.bool_or("caught"), "zoned": F.bool_or(~F.col("caught"))},
                 {"catches": F.count_if("caught"), "zoned": pct(F.count_if("zoned"), F.count_if("caught"))})


def _species(m: Model, caught: DataFrame) -> DataFrame:
    """Totals of all catches and the leading species, from catches or their totals by trip and species."""
    measures = ("weight", "value", "quantity")
    names = m.wh.dim_species.where("categorie_code is not null").select("categorie_code", "produit", "categorie_nom")
    by_code = caught.groupBy("species_code", "species_product").agg(*[F.sum(c).alias(c) for c in measures])
    named = by_code.join(names, (F.col("species_code") == F.col("categorie_code")) & F.col("species_product").eqNullSafe(F.col("produit")), "left")
    by_name = named.groupBy(F.coalesce("categorie_nom", F.lit(UNKNOWN_F)).alias("species")).agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in measures])
    first = F.when(F.col("species") != UNKNOWN_F, F.struct(-F.col("weight"), "species"))
    return by_name.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in measures], ratio(F.sum("value"), F.sum("weight")).alias("price"),
                       F.count(first).alias("species"), F.min_by("species", first).alias("top_species"),
                       pct(F.min_by("weight", first), F.sum("weight")).alias("top_species_pct"))


def _trips(m: Model, caught: DataFrame | None, ref: dt.date, before: dt.date) -> DataFrame:
    """Figures over trips: this year and the last up to the same day, and all of them.

    The weight caught is that of ``caught``, by default the mart's own total of each trip.
    """
    start = F.col("date_debut")
    periods = {"": start.between(F.lit(dt.date(ref.year, 1, 1)), F.lit(ref)), "earlier_": start.between(F.lit(dt.date(before.year, 1, 1)), F.lit(before))}
    sums = {"sea_days": "jours_mer", "fishing_days": "jours_peche", **dict(economy.MONEY)}
    means = {"mean_days": "duree_jours", "mean_revenue": "campagne_recette", "mean_profit": "campagne_benefice"}
    rows = m.marts.mart_trip_performance.withColumn("trip", F.lit(1)).select(
        "campagne_id", "trip", "annee", "date_debut", "date_fin", *{*sums.values(), *means.values()}, *([] if caught is not None else ["poids_capture_total"]))
    rows = rows.unionByName(caught.select("campagne_id", "weight"), allowMissingColumns=True) if caught is not None else rows.withColumnRenamed("poids_capture_total", "weight")
    facts = {"rows": F.count("trip"), "started": F.min(F.when(F.col("trip") == 1, F.coalesce("annee", F.lit(0)))), "weight": F.sum("weight"),
             "of_year": _ever(F.col("annee") == ref.year), "active": F.count_if((start <= F.lit(ref)) & (F.col("date_fin") >= F.lit(ref))),
             "losses": F.count_if(F.col("campagne_benefice") < 0)}
    figures = {"all_trips": F.count_if(F.col("rows") > 0), "active_trips": F.sum("active"), "loss_pct": pct(F.sum("losses"), F.sum("rows")),
               "weight_per_trip": ratio(F.sum(F.when(F.col("started") == ref.year, F.col("weight"))), F.count_if("of_year"))}
    for name, column in means.items():
        facts |= {f"{name}_sum": F.sum(column), f"{name}_n": F.count(column)}
        figures[name] = ratio(F.sum(f"{name}_sum"), F.sum(f"{name}_n"))
    for tag, inside in periods.items():
        facts[f"{tag}trips"] = _ever(inside)
        figures[f"{tag}trips"] = F.count_if(f"{tag}trips")
        for name, column in sums.items():
            facts[tag + name] = F.sum(F.when(inside, F.col(column)))
            figures[tag + name] = F.sum(tag + name)
    return fused(rows.where("campagne_id is not null"), "campagne_id", facts, figures).withColumn("fishing_pct", pct(F.col("fishing_days"), F.col("sea_days")))


def _expenses(m: Model) -> DataFrame:
    """The leading expense type, and what a trip with expenses costs."""
    rows = m.wh._expense_rows
    first = F.struct(-F.coalesce("amount", F.lit(float("-inf"))), "libelle")
    by_type = rows.groupBy("libelle").agg(F.sum("montant").alias("amount")).agg(
        F.sum("amount").alias("expenses"), F.min_by("libelle", first).alias("top_expense"), pct(F.min_by("amount", first), F.sum("amount")).alias("top_expense_pct"))
    trips = rows.agg(F.count_distinct("campagne_id").alias("paid_trips"))
    return side_by_side(by_type, trips).withColumn("mean_per_trip", ratio(F.col("expenses"), F.col("paid_trips")))


#: Each theme's figures: the job and the column that have it in full, the figure, its decimals and unit, and the figure of a year before or the name to show.
FIGURES = [
    ("people", "active_captains", "active_captains", "active_captains", 0, "", "earlier_captains", None),
    ("people", "captain_experience", "mean_years", "mean_years", 1, "years", None, None),
    ("people", "captain_mean_age", "mean_age", "mean_age", 1, "years", None, None),
    ("people", "captain_owner_groups", "captains: another owner", "other", 0, "", None, None),
    ("people", "captain_owner_groups", "captains: own boat", "own", 0, "", None, None),
    ("people", "captain_owner_groups", "captains: owner unknown", "unowned", 0, "", None, None),
    ("people", "captains_by_municipality", "rows", "communes", 0, "", None, None),
    ("people", "new_captains", "new_captains", "new_captains", 0, "", None, None),
    ("people", "women_share", "women_pct", "women", 1, "%", None, None),
    ("fleet", "fleet_age", "mean_age", "fleet_age", 1, "years", None, None),
    ("fleet", "vessel_age_stats", "median_age", "median_vessel_age", 0, "years", None, None),
    ("fleet", "vessel_age_stats", "pct_30_plus", "old_vessels", 1, "%", None, None),
    ("fleet", "vessel_count", "vessels", "vessels", 0, "", None, None),
    ("fleet", "vessel_motorisation", "vessels: no engine known", "no_engine", 0, "", None, None),
    ("fleet", "vessel_motorisation", "vessels: one engine", "one_engine", 0, "", None, None),
    ("fleet", "vessel_motorisation", "vessels: several engines", "more_engines", 0, "", None, None),
    ("catches", "catch_summary", "catches", "catches", 0, "", None, None),
    ("catches", "catch_summary", "price", "price", 0, "XPF", None, None),
    ("catches", "catch_summary", "species", "species", 0, "", None, None),
    ("catches", "catch_summary", "top_species", "top_species_pct", 1, "%", None, "top_species"),
    ("catches", "catch_summary", "value", "value", 0, "XPF", None, None),
    ("catches", "catch_summary", "weight", "weight", 0, "", None, None),
    ("catches", "catches_by_month", "quantity", "quantity", 0, "", None, None),
    ("catches", "zoned_catch_share", "pct", "zoned", 1, "%", None, None),
    ("activity", "active_trips", "rows", "active_trips", 0, "", None, None),
    ("activity", "catch_per_trip_by_year", "weight_per_trip", "weight_per_trip", 0, "", None, None),
    ("activity", "trip_duration_stats", "mean_days", "mean_days", 1, "days", None, None),
    ("activity", "trips_by_month", "trips", "all_trips", 0, "", None, None),
    ("activity", "year_to_date_stats", "fishing_pct", "fishing_pct", 1, "%", None, None),
    ("activity", "year_to_date_stats", "sea_days", "sea_days", 0, "", "earlier_sea_days", None),
    ("activity", "year_to_date_stats", "trips", "trips", 0, "", "earlier_trips", None),
    ("economy", "expenses_by_type", "nature_frais", "top_expense_pct", 1, "%", None, "top_expense"),
    ("economy", "mean_expense_per_trip", "mean_per_trip", "mean_per_trip", 0, "XPF", None, None),
    ("economy", "trip_profitability", "loss_pct", "loss_pct", 1, "%", None, None),
    ("economy", "trip_profitability", "mean_profit", "mean_profit", 0, "XPF", None, None),
    ("economy", "trip_profitability", "mean_revenue", "mean_revenue", 0, "XPF", None, None),
    ("economy", "year_to_date_stats", "cost", "cost", 0, "XPF", "earlier_cost", None),
    ("economy", "year_to_date_stats", "median_captain_profit", "median_captain_profit", 0, "XPF", None, None),
    ("economy", "year_to_date_stats", "profit", "profit", 0, "XPF", "earlier_profit", None),
    ("economy", "year_to_date_stats", "revenue", "revenue", 0, "XPF", "earlier_revenue", None),
]


def _stored_once(df: DataFrame) -> DataFrame:
    """Checkpoint what two figures read, where the session has a checkpoint folder."""
    return df.checkpoint() if df.sparkSession.sparkContext.getCheckpointDir() else df


def kpi_themes(m: Model, ref: dt.date | str = DEFAULT_REF) -> DataFrame:
    """The headline figures of the people, fleet, catches, activity and economy themes."""
    ref = as_date(ref)
    before = same_day_years_before(ref, 1)
    measures = {"weight": F.col("capture_poids_entier_total"), "value": F.col("capture_valeurxpf"), "quantity": F.col("capture_nombre")}
    if m.wh.unique_ids:
        caught, by_trip = m.wh._catch_grain.select("species_code", "species_product", *[c.alias(n) for n, c in measures.items()]), None
    else:
        caught = by_trip = _stored_once(m.wh._catch_grain.groupBy("campagne_id", "species_code", "species_product").agg(*[F.sum(c).alias(n) for n, c in measures.items()]))
    profits = _stored_once(economy._period_trips(m, ref, 0).groupBy("capitaine_id").agg(F.sum("campagne_benefice").alias("profit")).where("profit is not null"))
    row = side_by_side(_people(m, ref, before), _vessels(m, ref), _located(m), _species(m, caught), _trips(m, by_trip, ref, before), _expenses(m),
                       exact_quantiles(profits, "profit", [0.5]).select(F.col("q0").alias("median_captain_profit")))
    figures = []
    for theme, code, label, name, decimals, unit, earlier, shown in FIGURES:
        value = F.col(name).cast("double")
        text = F.coalesce(F.col(shown), F.lit(MISSING)) if shown else format_amount(value, decimals)
        change = variation(value, F.col(earlier)) if earlier else F.lit(None).cast("double")
        figures.append(F.struct(F.lit(theme).alias("theme"), F.lit(code).alias("code"), F.lit(label).alias("label"), value.alias("value"),
                                text.alias("text"), F.lit(unit).alias("unit"), change.alias("change")))
    return row.select(F.inline(F.array(*figures)))
