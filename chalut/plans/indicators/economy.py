"""Money: revenue, cost and profit per year, captain and trip; expenses by type."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chalut.functions.bands import Band, band_counts
from chalut.functions.dates import as_date, same_day_years_before
from chalut.functions.numbers import pct, ratio, variation
from chalut.functions.text import NOT_GIVEN
from chalut.operators.modelling import share_of_total, side_by_side
from chalut.operators.quantiles import exact_quantiles
from chalut.plans.indicators import DEFAULT_REF
from chalut.plans.indicators import people
from chalut.plans.model import Model

# Profit bands of a trip in XPF, left-closed: [low, high).
PROFIT_BANDS = [Band("Perte > 50 k", None, -50000), Band("Perte ≤ 50 k", -50000, 0),
                Band("0 à 50 k", 0, 50000), Band("50 à 100 k", 50000, 100000),
                Band("100 à 200 k", 100000, 200000), Band("Plus de 200 k", 200000, None)]
# Days-at-sea bands for expenses per trip: label and inclusive upper bound.
SEA_DAY_BANDS = [("1 jour", 1), ("2 jours", 2), ("3 à 4 jours", 4)]
SEA_DAY_LAST = "5 jours et plus"
OTHER_TYPES = "Autres natures"
EXPENSE_AXES = (None, "carburant_moteur_principal", "navire_categorie_navigation", "jours_mer")
# Tolerance in XPF for the profit identity and the licence revenue check.
TOLERANCE = 1.0

MONEY = [("revenue", "campagne_recette"), ("cost", "campagne_depense"), ("profit", "campagne_benefice")]


def _dated(m: Model) -> DataFrame:
    return m.marts.mart_trip_performance.where(F.col("annee").isNotNull())


def finances_by_year(m: Model) -> DataFrame:
    """Declared revenue, cost and profit of trips summed per start year."""
    return (_dated(m).groupBy("annee").agg(*[F.sum(c).alias(a) for a, c in MONEY]).orderBy("annee"))


def profit_by_captain_year(m: Model) -> DataFrame:
    """Declared revenue, cost and profit per (start year, captain); unknown captain is one group."""
    return (_dated(m).groupBy("annee", "capitaine_id")
            .agg(*[F.sum(c).alias(a) for a, c in MONEY]))


def captain_profit_summary(m: Model) -> DataFrame:
    """Per year: captains, median and mean captain profit, percentage of captains losing money.

    The median is exact and computed without holding a year's values in one task.
    """
    g = profit_by_captain_year(m)
    p = F.col("profit")
    stats = g.groupBy("annee").agg(
        F.count_distinct("capitaine_id").cast("long").alias("captains"),
        F.avg(p).cast("double").alias("mean_profit"),
        pct(F.count_if(p < 0), F.count(F.lit(1))).alias("loss_pct"))
    med = exact_quantiles(g, "profit", [0.5], ["annee"]).select(
        "annee", F.col("q0").alias("median_profit"))
    return (stats.join(med, "annee", "left")
                 .select("annee", "captains", "median_profit", "mean_profit", "loss_pct")
                 .orderBy("annee"))


def profit_quartiles(m: Model) -> DataFrame:
    """Per year: minimum, exact quartiles (linear interpolation) and maximum of captain profit."""
    g = profit_by_captain_year(m).where(F.col("profit").isNotNull())
    ends = g.groupBy("annee").agg(F.min("profit").alias("min"), F.max("profit").alias("max"))
    qs = exact_quantiles(g, "profit", [0.25, 0.5, 0.75], ["annee"])
    return (ends.join(qs, "annee", "inner")
                .select("annee", "min", F.col("q0").alias("q1"), F.col("q1").alias("median"),
                        F.col("q2").alias("q3"), "max").orderBy("annee"))


def profit_quartiles_approx(m: Model, accuracy: int = 10000) -> DataFrame:
    """Per year: approximate quartiles from a mergeable sketch (rank error about 1/accuracy)."""
    g = profit_by_captain_year(m).where(F.col("profit").isNotNull())
    q = F.percentile_approx(F.col("profit"), [0.25, 0.5, 0.75], accuracy)
    return (g.groupBy("annee").agg(F.min("profit").alias("min"), q.alias("_q"),
                                   F.max("profit").alias("max"))
             .select("annee", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                     F.col("_q")[2].alias("q3"), "max").orderBy("annee"))


def _gap() -> F.Column:
    return F.col("campagne_benefice") - (F.col("campagne_recette") - F.col("campagne_depense"))


def trip_profitability(m: Model) -> DataFrame:
    """One row: mean revenue, cost and profit, median profit, loss share and identity gaps."""
    t = m.marts.mart_trip_performance
    p = F.col("campagne_benefice")
    stats = t.agg(F.avg("campagne_recette").alias("mean_revenue"),
                  F.avg("campagne_depense").alias("mean_cost"), F.avg(p).alias("mean_profit"),
                  pct(F.count_if(p < 0), F.count(F.lit(1))).alias("loss_pct"),
                  F.count_if(F.abs(_gap()) > TOLERANCE).cast("long").alias("gaps"))
    med = exact_quantiles(t, "campagne_benefice", [0.5]).select(F.col("q0").alias("median_profit"))
    return side_by_side(stats, med).select("mean_revenue", "mean_cost", "mean_profit", "median_profit",
                                           "loss_pct", "gaps")


def trip_profit_bands(m: Model) -> DataFrame:
    """Trips per declared-profit band, six dense left-closed bands."""
    return band_counts(m.marts.mart_trip_performance, "campagne_benefice", PROFIT_BANDS, "trips")


def profit_identity_gaps(m: Model) -> DataFrame:
    """Trips whose declared profit differs from revenue minus cost by more than 1 XPF."""
    t = m.marts.mart_trip_performance
    return (t.where(F.col("campagne_recette").isNotNull() & F.col("campagne_depense").isNotNull()
                    & F.col("campagne_benefice").isNotNull() & (F.abs(_gap()) > TOLERANCE))
             .select("campagne_id", _gap().alias("gap")))


def expenses_by_type(m: Model) -> DataFrame:
    """Total expense amount and share per expense type, largest first."""
    e = m.marts.mart_trip_expense
    g = (e.groupBy(F.coalesce("nature_frais", F.lit(NOT_GIVEN)).alias("nature_frais"))
          .agg(F.sum("montant").alias("amount")))
    return share_of_total(g, "amount", "share_pct").orderBy(F.desc_nulls_last("amount"), "nature_frais")


def expenses_year_type(m: Model) -> DataFrame:
    """Expense amounts per (year, type): the long form of the year × type grid."""
    e = m.marts.mart_trip_expense.where(F.col("annee").isNotNull() & F.col("nature_frais").isNotNull())
    return e.groupBy("annee", "nature_frais").agg(F.sum("montant").alias("amount")).orderBy(
        "annee", "nature_frais")


def expense_trend_top5(m: Model, k: int = 5) -> DataFrame:
    """Yearly amounts of the k leading expense types, the others folded into one series.

    Every year shows every series, with 0 where it has no expense of that kind.
    The ranking is bounded by the list of expense types.
    """
    grid = expenses_year_type(m)
    present = grid.select("nature_frais").distinct()
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("amount"), "nature_frais"))
    ranks = expenses_by_type(m).join(present, "nature_frais", "left_semi").select(
        "nature_frais", F.least(rank, F.lit(k + 1)).alias("_ord"))
    ranks = ranks.withColumn("series", F.when(F.col("_ord") <= k, F.col("nature_frais")).otherwise(OTHER_TYPES))
    series = ranks.agg(F.array_sort(F.collect_set(F.struct("_ord", "series"))).alias("s"))
    amounts = grid.join(ranks, "nature_frais").groupBy("annee", "_ord").agg(F.sum("amount").alias("_sum"))
    years = amounts.groupBy("annee").agg(F.map_from_entries(F.collect_list(F.struct("_ord", "_sum"))).alias("_sums"))
    long = years.withColumn("_s", F.explode(series.scalar())).orderBy("annee", "_s._ord")
    return long.select("annee", F.col("_s.series").alias("series"),
                       F.coalesce(F.try_element_at("_sums", F.col("_s._ord")), F.lit(0.0)).alias("amount"))


def _sea_day_band(col: F.Column) -> F.Column:
    out = F.when(col.isNull(), F.lit(NOT_GIVEN))
    for label, upper in SEA_DAY_BANDS:
        out = out.when(col <= upper, F.lit(label))
    return out.otherwise(F.lit(SEA_DAY_LAST))


def mean_expense_per_trip(m: Model, axis: str | None = None) -> DataFrame:
    """Expenses divided by the number of distinct trips having expenses, overall or per group."""
    if axis not in EXPENSE_AXES:
        raise ValueError(f"axis must be one of {EXPENSE_AXES}")
    e = m.marts.mart_trip_expense
    mean = ratio(F.sum("montant"), F.count_distinct("campagne_id")).alias("mean_per_trip")
    if axis is None:
        return e.agg(F.lit(None).cast("string").alias("group_label"), mean)
    if axis == "jours_mer":
        labels = [b[0] for b in SEA_DAY_BANDS] + [SEA_DAY_LAST, NOT_GIVEN]
        g = e.groupBy(_sea_day_band(F.col("jours_mer")).alias("group_label")).agg(mean)
        order = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("group_label"))
        return g.orderBy(order)
    g = e.groupBy(F.coalesce(axis, F.lit(NOT_GIVEN)).alias("group_label")).agg(mean)
    return g.orderBy(F.desc_nulls_last("mean_per_trip"), "group_label")


def mean_expense_by_axis(m: Model) -> DataFrame:
    """Trips with expenses, their total and the mean per trip, by engine fuel, navigation category and days at sea."""
    groups = {"carburant_moteur_principal": F.coalesce("carburant_moteur_principal", F.lit(NOT_GIVEN)),
              "navire_categorie_navigation": F.coalesce("navire_categorie_navigation", F.lit(NOT_GIVEN)),
              "jours_mer": _sea_day_band(F.col("jours_mer"))}
    # One row per trip and group first: fewer rows then meet the distinct count.
    per_trip = m.marts.mart_trip_expense.groupBy(
        "campagne_id", *[g.alias(axis) for axis, g in groups.items()]).agg(F.sum("montant").alias("_amount"))
    each = per_trip.select("campagne_id", "_amount", F.inline(F.array(*[
        F.struct(F.lit(axis).alias("axis"), F.col(axis).alias("group_label")) for axis in groups])))
    g = each.groupBy("axis", "group_label").agg(
        F.count_distinct("campagne_id").cast("long").alias("trips"), F.sum("_amount").alias("amount"))
    return g.withColumn("mean_per_trip", ratio(F.col("amount"), F.col("trips")))


def year_to_date_stats(m: Model, ref: dt.date | str = DEFAULT_REF, shift: int = 0) -> DataFrame:
    """Trip activity and money from 1 January to ref (moved back ``shift`` years)."""
    ref = as_date(ref)
    if shift < 0:
        raise ValueError("shift must be >= 0")
    t = _period_trips(m, ref, shift)
    totals = _period_totals(t)
    per_captain = t.groupBy("capitaine_id").agg(F.sum("campagne_benefice").alias("_p")).where(
        F.col("_p").isNotNull())
    captains = per_captain.agg(pct(F.count_if(F.col("_p") < 0), F.count(F.lit(1)))
                               .alias("losing_captains_pct"))
    median = exact_quantiles(per_captain, "_p", [0.5]).select(F.col("q0").alias("median_captain_profit"))
    row = side_by_side(totals, captains, median)
    return row.select("trips", "sea_days", pct(F.col("_fishing"), F.col("sea_days")).alias("fishing_pct"),
                      "revenue", "cost", "profit", "median_captain_profit", "losing_captains_pct")


def _period_trips(m: Model, ref: dt.date, shift: int) -> DataFrame:
    """Performance-mart rows whose start lies between 1 January and ref moved back ``shift`` years."""
    end = same_day_years_before(ref, shift)
    start = dt.date(end.year, 1, 1)
    return m.marts.mart_trip_performance.where(F.col("date_debut").between(F.lit(start), F.lit(end)))


def _period_totals(t: DataFrame) -> DataFrame:
    return t.agg(
        F.count_distinct("campagne_id").cast("long").alias("trips"),
        F.sum("jours_mer").alias("sea_days"),
        F.sum("jours_peche").alias("_fishing"),
        *[F.sum(c).alias(a) for a, c in MONEY])


def year_to_date_totals(m: Model, ref: dt.date | str = DEFAULT_REF, shift: int = 0) -> DataFrame:
    """One row: trips, sea days and money of the year-to-date period, without per-captain figures."""
    totals = _period_totals(_period_trips(m, as_date(ref), shift))
    return totals.select("trips", "sea_days", "revenue", "cost", "profit")


YOY_MEASURES = ["active_captains", "trips", "sea_days", "revenue", "cost", "profit", "mean_age"]


def year_on_year_change(m: Model, ref: dt.date | str = DEFAULT_REF) -> DataFrame:
    """Headline figures at ref and one year earlier, with their percentage change."""
    ref = as_date(ref)
    prev = same_day_years_before(ref, 1)

    def figures(day: dt.date, shift: int, tag: str) -> list[DataFrame]:
        ytd = year_to_date_totals(m, ref, shift).select(
            *[F.col(c).cast("double").alias(f"{tag}_{c}") for c in
              ["trips", "sea_days", "revenue", "cost", "profit"]])
        act = people.active_captains(m, day).select(
            F.col("active_captains").cast("double").alias(f"{tag}_active_captains"))
        age = people.captain_mean_age(m, day).select(F.col("mean_age").alias(f"{tag}_mean_age"))
        return [ytd, act, age]

    row = side_by_side(*figures(ref, 0, "cur"), *figures(prev, 1, "prev"))
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(f"cur_{name}").alias("current"),
                 F.col(f"prev_{name}").alias("previous"),
                 variation(F.col(f"cur_{name}"), F.col(f"prev_{name}")).alias("change_pct"))
        for name in YOY_MEASURES])))


def licence_revenue_reconciliation(m: Model) -> DataFrame:
    """Licences whose declared revenue differs from the sum of their trips' revenue by over 1 XPF."""
    trips = (m.wh.fact_trip.where(F.col("carte_id").isNotNull()).groupBy("carte_id")
             .agg(F.sum(F.coalesce("campagne_recette", F.lit(0.0))).alias("trips_revenue")))
    lic = m.wh.fact_licence.select("carte_id", F.coalesce("carte_recette", F.lit(0.0)).alias("licence_revenue"))
    j = lic.join(trips, "carte_id", "inner")
    return j.where(F.abs(F.col("licence_revenue") - F.col("trips_revenue")) > TOLERANCE).select(
        "carte_id", "licence_revenue", "trips_revenue")

