"""Captains over time: where they lived, what they fished, and which declarations are missing or doubtful."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chalut.functions.dates import as_date
from chalut.functions.text import strip_space
from chalut.operators.keys import left_lookup
from chalut.plans.indicators import DEFAULT_REF
from chalut.plans.indicators.people import active_licences
from chalut.plans.model import Model

#: Spelling of a municipality that nobody entered.
NO_MUNICIPALITY = "NON RENSEIGNÉE"
FIRST_YEAR, LAST_YEAR = 1990, 2050
MONEY = {"jours_mer": "campagne_jours_mer", "recette": "campagne_recette", "depense": "campagne_depense", "benefice": "campagne_benefice"}


def captain_municipality_history(m: Model) -> DataFrame:
    """Each captain's municipalities as periods without gaps, from the issue dates of licences."""
    commune = F.upper(strip_space("capitaine_commune"))
    days = (m.staging.licences.where(F.col("capitaine_id").isNotNull() & F.col("carte_date_delivrance").isNotNull())
            .select("capitaine_id", F.col("carte_date_delivrance").alias("valid_from"), commune.alias("commune"))
            .where((F.col("commune") != "") & (F.col("commune") != NO_MUNICIPALITY))
            .groupBy("capitaine_id", "valid_from").agg(F.max("commune").alias("commune")))
    in_time = Window.partitionBy("capitaine_id").orderBy("valid_from")
    moves = days.withColumn("_before", F.lag("commune").over(in_time)).where(~F.col("commune").eqNullSafe(F.col("_before")))
    return moves.select("capitaine_id", "commune", "valid_from", F.date_sub(F.lead("valid_from").over(in_time), 1).alias("valid_to"))


def _declared_trips(m: Model) -> DataFrame:
    """One row per trip with a usable start: its captain, day and year of start, and summed money."""
    captains = m.staging.licences.groupBy(F.col("carte_id").alias("_carte")).agg(F.min("capitaine_id").alias("capitaine_id"))
    rows = left_lookup(m.staging.trips, captains, "campagne_carte_id", "_carte", "campagne_id")
    start = F.col("campagne_date_debut")
    return (rows.groupBy("campagne_id").agg(F.min(F.when(F.year(start).between(FIRST_YEAR, LAST_YEAR), start)).alias("start"),
                                            F.min("capitaine_id").alias("capitaine_id"), *[F.sum(c).alias(n) for n, c in MONEY.items()])
            .where(F.col("start").isNotNull()).withColumn("annee", F.year("start")))


def _caught(m: Model, *by: str) -> DataFrame:
    """Catch weight by trip and ``by``."""
    catches = m.staging.catches.where(F.col("capture_campagne_id").isNotNull())
    return catches.groupBy(F.col("capture_campagne_id").alias("_trip"), *by).agg(F.coalesce(F.sum("capture_poids_entier_total"), F.lit(0.0)).alias("weight"))


def municipality_activity(m: Model) -> DataFrame:
    """Captains, trips, catch weight and revenue per municipality and year, each trip where its captain lived when it started."""
    history = (captain_municipality_history(m).groupBy(F.col("capitaine_id").alias("_captain"))
               .agg(F.array_sort(F.collect_list(F.struct("valid_from", "commune"))).alias("_homes")))
    trips = left_lookup(_declared_trips(m), history, "capitaine_id", "_captain", "campagne_id")
    since = F.filter("_homes", lambda h: h["valid_from"] <= F.col("start"))
    home = F.coalesce(F.try_element_at(since, F.lit(-1)), F.get("_homes", F.lit(0)))["commune"]
    caught = _caught(m)
    return (trips.withColumn("commune", F.coalesce(home, F.lit(NO_MUNICIPALITY))).join(caught, trips["campagne_id"] == caught["_trip"], "left")
            .groupBy("commune", "annee").agg(F.count_distinct("capitaine_id").alias("captains"), F.count(F.lit(1)).alias("trips"),
                                             *[F.coalesce(F.sum(c), F.lit(0.0)).alias(n) for n, c in (("weight", "weight"), ("revenue", "recette"))]))


def captain_year_statement(m: Model) -> DataFrame:
    """Trips, days at sea, money, catch weight, main species and largest expense of each captain and year.

    Catches and expenses are summed by trip before they meet the captain, so a trip's own figures count once.
    """
    trips = _declared_trips(m).where(F.col("capitaine_id").isNotNull())
    group = ["capitaine_id", "annee"]
    whose = trips.select("campagne_id", *group)

    def leading(parts: DataFrame, name: str, amount: str, out: str) -> DataFrame:
        """The name with the greatest sum above 0, and the sum of all."""
        sums = whose.join(parts, whose["campagne_id"] == parts["_trip"]).groupBy(*group, name).agg(F.sum(amount).alias("_sum"))
        first = F.when((F.col("_sum") > 0) & F.col(name).isNotNull(), F.struct(-F.col("_sum"), name))
        return sums.groupBy(*group).agg(F.min_by(name, first).alias(out), F.sum("_sum").alias(f"_{out}"))

    money = trips.groupBy(*group).agg(F.count(F.lit(1)).alias("trips"), *[F.sum(n).alias(n) for n in MONEY])
    species = leading(_caught(m, "capture_categorie_code"), "capture_categorie_code", "weight", "main_species")
    expenses = leading(m.staging.expenses.select(F.col("campagne_id").alias("_trip"), "frais_id", "montant"), "frais_id", "montant", "main_expense")
    return (money.join(species, group, "left").join(expenses, group, "left")
            .select(*group, "trips", *MONEY, F.coalesce("_main_species", F.lit(0.0)).alias("weight"), "main_species", "main_expense"))


def overlapping_trips(m: Model) -> DataFrame:
    """Pairs of trips on one licence that cover the same days.

    Of two such trips one is at sea on the day the other starts, so trips meet by licence and day, not all with all.
    """
    start, end = F.col("campagne_date_debut"), F.col("campagne_date_fin")
    trips = (m.staging.trips.where(F.col("campagne_carte_id").isNotNull() & (start <= end))
             .select(F.col("campagne_carte_id").alias("carte_id"), F.col("campagne_id").alias("id"), start.alias("start"), end.alias("end")).distinct())
    at_sea = trips.withColumn("day", F.explode(F.sequence("start", "end"))).alias("a")
    starting = trips.withColumn("day", F.col("start")).alias("b")
    pairs = at_sea.join(starting, ["carte_id", "day"]).where("a.id <> b.id and a.start < b.end and b.start < a.end")
    days = F.datediff(F.least("a.end", "b.end"), F.greatest("a.start", "b.start")) + 1
    return pairs.groupBy("carte_id", F.least("a.id", "b.id").alias("trip_a"), F.greatest("a.id", "b.id").alias("trip_b")).agg(F.max(days).alias("days"))


def licences_without_trips(m: Model, ref: dt.date | str = DEFAULT_REF) -> DataFrame:
    """Active licences that no trip names by ``ref``, with the captain's latest trip on any licence."""
    ref = as_date(ref)
    start = F.col("campagne_date_debut")
    declared = (m.staging.trips.where(F.col("campagne_carte_id").isNotNull() & (start.isNull() | (start <= F.lit(ref))))
                .groupBy(F.col("campagne_carte_id").alias("carte_id")).agg(F.max(start).alias("last_trip")))
    last = (m.staging.licences.where(F.col("capitaine_id").isNotNull()).select("carte_id", "capitaine_id").distinct()
            .join(declared, "carte_id").groupBy("capitaine_id").agg(F.max("last_trip").alias("last_trip")))
    return (active_licences(m, ref).join(declared, "carte_id", "left_anti").groupBy("carte_id", "capitaine_id")
            .agg(F.min("date_delivrance").alias("date_delivrance")).join(last, "capitaine_id", "left")
            .select("carte_id", "capitaine_id", "date_delivrance", "last_trip"))
