"""Who fishes: active captains, their ages, sex, municipalities, experience and owners.

A captain is active on a date when it holds a licence of that date's year,
with no status, issued on or before that date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalut.functions.bands import Band, band_counts
from chalut.functions.dates import age_years, as_date
from chalut.functions.numbers import pct
from chalut.functions.text import NOT_GIVEN, NOT_GIVEN_F, clean_text, is_woman, label_missing, strip_space
from chalut.plans.indicators import DEFAULT_REF
from chalut.plans.model import Model
from chalut.plans.warehouse import UNKNOWN_M

# Age bands of active captains (ages inclusive); ages above 200 fall in no band.
AGE_BANDS = [Band("Moins de 30 ans", 0, 29, True), Band("30 à 44 ans", 30, 44, True),
             Band("45 à 59 ans", 45, 59, True), Band("60 ans et plus", 60, 200, True)]
# Experience bands: number of distinct licence years.
EXPERIENCE_BANDS = [Band("1 an", 1, 1, True), Band("2 ans", 2, 2, True), Band("3 ans", 3, 3, True),
                    Band("4 ans", 4, 4, True), Band("5 ans et plus", 5)]
EXPERIENCE_MEAN = "Moyenne"
OWNER_GROUPS = ["Capitaine = patron", "Patron différent", "Patron non renseigné"]


def _year_text(ref: dt.date) -> str:
    return f"{ref.year:04d}"


def _is_active(ref: dt.date) -> Column:
    return (F.col("capitaine_id").isNotNull()
            & (strip_space("carte_annee") == _year_text(ref))
            & F.col("carte_autorisation_statut").isNull()
            & (F.col("carte_date_delivrance") <= F.lit(ref)))


def active_licences(m: Model, ref: dt.date | str = DEFAULT_REF) -> DataFrame:
    """Licences that make their captain active on ``ref``."""
    ref = as_date(ref)
    return m.staging.licences.where(_is_active(ref)).select(
        "carte_id", "capitaine_id", F.col("patron_pecheur_id").alias("patron_id"),
        clean_text("capitaine_commune").alias("commune"),
        F.col("carte_date_delivrance").alias("date_delivrance"))


def active_set(m: Model, ref: dt.date | str = DEFAULT_REF) -> DataFrame:
    """Distinct active captain ids."""
    return active_licences(m, ref).select("capitaine_id").distinct()


def active_captains(m: Model, ref: dt.date | str = DEFAULT_REF) -> DataFrame:
    """One row: the number of distinct active captains."""
    return active_licences(m, ref).agg(
        F.count_distinct("capitaine_id").cast("long").alias("active_captains"))


def _persons(m: Model) -> DataFrame:
    return m.wh.dim_person.where(F.col("personne_id").isNotNull()).select(
        F.col("personne_id").alias("capitaine_id"), "date_naissance", "sexe")


def _active_people(m: Model, ref: dt.date) -> DataFrame:
    """Each active captain once, with its age (NULL when unknown) and sex text."""
    act = active_set(m, ref)
    p = _persons(m)
    j = act.join(p, "capitaine_id", "left")
    birth = F.col("date_naissance")
    age = F.when(birth.isNotNull() & (birth <= F.lit(ref)), age_years(birth, F.lit(ref)))
    return j.select("capitaine_id", age.alias("age"), "sexe")


def captain_mean_age(m: Model, ref: dt.date | str = DEFAULT_REF) -> DataFrame:
    """One row: mean calendar-year age of active captains with a known birth date, and their number."""
    ref = as_date(ref)
    people = _active_people(m, ref)
    return people.agg(F.avg("age").cast("double").alias("mean_age"),
                      F.count("age").cast("long").alias("aged_captains"))


def captain_age_bands(m: Model, ref: dt.date | str = DEFAULT_REF) -> DataFrame:
    """Active captains per age band, empty bands shown, unknown ages in 'Non renseigné'."""
    ref = as_date(ref)
    return band_counts(_active_people(m, ref), "age", AGE_BANDS, "captains", null_label=NOT_GIVEN)


def captain_sex_split(m: Model, ref: dt.date | str = DEFAULT_REF) -> DataFrame:
    """Active captains per sex text; NULL and 'Inconnu' merge into 'Non renseigné'."""
    ref = as_date(ref)
    people = _active_people(m, ref)
    label = label_missing("sexe", NOT_GIVEN, sentinel=UNKNOWN_M)
    return (people.groupBy(label.alias("sexe"))
                  .agg(F.count(F.lit(1)).cast("long").alias("captains"))
                  .orderBy(F.desc("captains"), "sexe"))


def women_share(m: Model, ref: dt.date | str = DEFAULT_REF) -> DataFrame:
    """One row: women as a percentage of active captains."""
    ref = as_date(ref)
    people = _active_people(m, ref)
    return people.agg(pct(F.count_if(is_woman("sexe")), F.count(F.lit(1))).alias("women_pct"))


def captains_by_municipality(m: Model, ref: dt.date | str = DEFAULT_REF) -> DataFrame:
    """Distinct active captains per captain municipality of their active licences, largest first."""
    act = active_licences(m, ref)
    commune = F.coalesce("commune", F.lit(NOT_GIVEN_F))
    return (act.groupBy(commune.alias("commune"))
               .agg(F.count_distinct("capitaine_id").cast("long").alias("captains"))
               .orderBy(F.desc("captains"), "commune"))


def captain_owner_groups(m: Model, ref: dt.date | str = DEFAULT_REF) -> DataFrame:
    """Active captains who are their own owner, have another owner, or an unknown one."""
    act = active_licences(m, ref)
    cap, own = F.col("capitaine_id"), F.col("patron_id")
    conds = [own == cap, own.isNotNull() & (own != cap), own.isNull()]
    agg = act.agg(F.count_distinct(cap).alias("_all"),
                  *[F.count_distinct(F.when(c, cap)).alias(f"g{i}") for i, c in enumerate(conds)])
    rows = agg.select(F.col("_all"), F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("_ord"), F.lit(lab).alias("situation"),
                 F.col(f"g{i}").cast("long").alias("captains")) for i, lab in enumerate(OWNER_GROUPS)])))
    return rows.select("situation", "captains",
                       pct(F.col("captains"), F.col("_all")).alias("share_pct"))


def _status_free_years(m: Model) -> DataFrame:
    """(captain, stripped licence year text) of licences with no status and a year."""
    lic = m.staging.licences
    return lic.where(F.col("capitaine_id").isNotNull()
                     & F.col("carte_autorisation_statut").isNull()
                     & F.col("carte_annee").isNotNull()).select(
        "capitaine_id", strip_space("carte_annee").alias("annee_txt"))


def _experience(m: Model, ref: dt.date) -> DataFrame:
    """Per active captain: distinct status-free licence years up to ref's year (text order)."""
    years = _status_free_years(m).where(F.col("annee_txt") <= _year_text(ref))
    act = active_set(m, ref)
    return (years.join(act, "capitaine_id", "left_semi")
                 .groupBy("capitaine_id").agg(F.count_distinct("annee_txt").alias("years")))


def captain_experience(m: Model, ref: dt.date | str = DEFAULT_REF) -> DataFrame:
    """Active captains per number of licence years (dense bands) and the mean number of years."""
    ref = as_date(ref)
    exp = _experience(m, ref)
    bands = band_counts(exp, "years", EXPERIENCE_BANDS, "captains").select(
        "ordinal", "band", "captains", F.lit(None).cast("double").alias("mean_years"))
    mean = exp.agg(F.lit(len(EXPERIENCE_BANDS) + 1).alias("ordinal"), F.lit(EXPERIENCE_MEAN).alias("band"),
                   F.lit(None).cast("long").alias("captains"), F.avg("years").cast("double").alias("mean_years"))
    return bands.unionByName(mean).orderBy("ordinal").select("band", "captains", "mean_years")


def new_captains(m: Model, ref: dt.date | str = DEFAULT_REF) -> DataFrame:
    """One row: active captains whose first status-free licence year is ref's year."""
    ref = as_date(ref)
    first = (_status_free_years(m).join(active_set(m, ref), "capitaine_id", "left_semi")
             .groupBy("capitaine_id").agg(F.min("annee_txt").alias("first")))
    return first.agg(F.count_if(F.col("first") == _year_text(ref)).cast("long").alias("new_captains"))


def active_captains_by_year(m: Model, ref: dt.date | str = DEFAULT_REF) -> DataFrame:
    """Active captains and their mean age for each licence year up to ref's year.

    Year y is evaluated at the earlier of ref and 31 December of y. All years
    are computed in one pass over the licences: a licence can only be active
    at the evaluation date of its own year.
    """
    ref = as_date(ref)
    lic = m.staging.licences
    txt = strip_space("carte_annee")
    year = F.when(txt.rlike(r"^[0-9]+\z"), txt.try_cast("int"))
    tagged = lic.select("capitaine_id", "carte_autorisation_statut", "carte_date_delivrance",
                        txt.alias("annee_txt"), year.alias("annee"))
    tagged = tagged.where(F.col("annee") <= ref.year).withColumn(
        "eval_date", F.when(F.col("annee") < ref.year,
                            F.make_date(F.col("annee"), F.lit(12), F.lit(31))).otherwise(F.lit(ref)))
    years = tagged.select("annee").distinct()
    active = tagged.where(
        F.col("capitaine_id").isNotNull()
        & (F.col("annee_txt") == F.lpad(F.year("eval_date").cast("string"), 4, "0"))
        & F.col("carte_autorisation_statut").isNull()
        & (F.col("carte_date_delivrance") <= F.col("eval_date"))
    ).select("annee", "eval_date", "capitaine_id").distinct()
    p = _persons(m).select("capitaine_id", "date_naissance")
    aged = active.join(p, "capitaine_id", "left")
    birth = F.col("date_naissance")
    age = F.when(birth.isNotNull() & (birth <= F.col("eval_date")),
                 F.year("eval_date") - F.year(birth))
    per_year = aged.groupBy("annee").agg(
        F.count_distinct("capitaine_id").cast("long").alias("active_captains"),
        F.avg(age).cast("double").alias("mean_age"))
    return (years.join(per_year, "annee", "left")
                 .select("annee", F.coalesce("active_captains", F.lit(0)).cast("long").alias("active_captains"),
                         "mean_age")
                 .orderBy("annee"))
