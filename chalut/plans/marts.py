"""Trip marts: denormalised tables at trip, trip×species and trip×expense grain.

Catch measures are aggregated per trip (or per trip and species) before they
meet the trip attributes, so no join fans out and the large catch table is
shuffled once. Catches are counted by distinct id, since a source may repeat one.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalut.functions.dates import key_to_date
from chalut.functions.text import NOT_GIVEN, NOT_GIVEN_F, label_missing
from chalut.operators.keys import left_lookup, one_per_key
from chalut.plans.warehouse import UNKNOWN_F, UNKNOWN_M, Warehouse

MARTS = ["mart_trip_performance", "mart_trip_catch", "mart_trip_expense"]


class Marts:
    """Lazy builders of the three trip marts from a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse
        self.spark = warehouse.spark

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def _trip_people(self) -> DataFrame:
        """fact_trip rows with the captain of their licence, and its municipality and sex."""
        t = self.wh._trip_base
        p = self.wh.dim_person.where(F.col("personne_id").isNotNull()).select(
            F.col("personne_id").alias("_pid"), F.col("commune").alias("_commune"),
            F.col("sexe").alias("_sexe"))
        return left_lookup(t, p, "capitaine_id", "_pid", "campagne_id", unique=True).drop("_pid")

    def _trip_catches(self) -> DataFrame:
        """Catches of known trips, brought together by trip: counting distinct ids, summing and joining the trip then need no further shuffle."""
        c = self.wh._catch_grain.where(F.col("campagne_id").isNotNull())
        return c.repartition("campagne_id")

    @cached_property
    def mart_trip_performance(self) -> DataFrame:
        """One row per trip: start calendar, dates, captain, effort, money and catch totals."""
        t = self._trip_people
        c = self._trip_catches()
        rolled = c.groupBy(F.col("campagne_id").alias("_trip")).agg(
            self.wh.count_ids("capture_id").cast("int").alias("nombre_captures"),
            F.sum("capture_nombre").alias("quantite_capturee_total"),
            F.sum("capture_poids_entier_total").alias("poids_capture_total"),
            F.sum("capture_valeurxpf").alias("valeur_captures_total"))
        j = t.join(rolled, t["campagne_id"] == rolled["_trip"], "left")
        start = key_to_date(F.col("temps_debut_key"))
        return j.select(
            "campagne_id", "carte_id",
            F.year(start).alias("annee"), F.month(start).alias("mois"),
            F.quarter(start).alias("trimestre"), start.alias("date_debut"),
            key_to_date(F.col("temps_fin_key")).alias("date_fin"),
            "capitaine_id",
            F.coalesce(F.col("_commune"), F.lit(NOT_GIVEN_F)).alias("capitaine_commune"),
            label_missing("_sexe", NOT_GIVEN, sentinel=UNKNOWN_M).alias("capitaine_sexe"),
            "duree_jours", F.col("campagne_jours_mer").alias("jours_mer"),
            F.col("campagne_jours_peche").alias("jours_peche"),
            F.col("campagne_nbre_equipage").alias("nbre_equipage"),
            F.col("campagne_nbr_femme_abord").alias("nbr_femme_abord"),
            F.coalesce("nombre_captures", F.lit(0)).alias("nombre_captures"),
            "quantite_capturee_total", "poids_capture_total", "valeur_captures_total",
            "campagne_benefice", "campagne_depense", "campagne_recette")

    @cached_property
    def mart_trip_catch(self) -> DataFrame:
        """One row per (trip, species): labels, period, captain and catch totals."""
        c = self._trip_catches()
        rolled = c.groupBy("campagne_id", "species_code", "species_product").agg(
            self.wh.count_ids("capture_id").cast("int").alias("nombre_captures"),
            F.sum("capture_nombre").alias("quantite_capturee"),
            F.sum("capture_poids_entier_total").alias("poids_capture"),
            F.sum("capture_valeurxpf").alias("valeur_captures"))
        t = self.wh._trip_base.select(F.col("campagne_id").alias("_trip"), "temps_debut_key",
                                      "capitaine_id")
        t = t if self.wh.unique_ids else one_per_key(t, "_trip")
        j = rolled.join(t, rolled["campagne_id"] == t["_trip"], "left")
        sp = self.wh.dim_species.where(F.col("categorie_code").isNotNull()).select(
            F.col("categorie_code").alias("_code"), F.col("produit").alias("_produit"),
            F.col("categorie_nom").alias("_nom"))
        j = j.join(sp, (j["species_code"] == sp["_code"])
                   & j["species_product"].eqNullSafe(sp["_produit"]), "left")
        unknown = F.col("species_code").isNull()
        key = F.coalesce("temps_debut_key", F.lit(-1))
        start = key_to_date(key)
        return j.select(
            "campagne_id", F.col("species_code").alias("categorie_code"),
            F.col("species_product").alias("produit_key"),
            F.when(unknown, F.lit(UNKNOWN_F)).otherwise(F.coalesce("_nom", F.lit(NOT_GIVEN)))
             .alias("categorie_nom"),
            F.when(unknown, F.lit(UNKNOWN_M)).otherwise(F.coalesce("species_product", F.lit(NOT_GIVEN)))
             .alias("produit"),
            F.year(start).alias("annee"), F.month(start).alias("mois"), "capitaine_id",
            "nombre_captures", "quantite_capturee", "poids_capture", "valeur_captures")

    @cached_property
    def mart_trip_expense(self) -> DataFrame:
        """One row per (trip, expense type) with period, captain, vessel and preferred engine."""
        e = self.wh._expense_rows
        t = self.wh._trip_base.select(F.col("campagne_id").alias("_trip"), "temps_debut_key",
                                      "capitaine_id", "navire_id",
                                      F.col("campagne_jours_mer").alias("jours_mer"))
        t = t if self.wh.unique_ids else one_per_key(t, "_trip")
        j = e.join(t, e["campagne_id"] == t["_trip"], "left")
        v = self.wh.dim_vessel.where(F.col("navire_id").isNotNull()).select(
            F.col("navire_id").alias("_v"), F.col("categorie_navigation").alias("navire_categorie_navigation"),
            F.col("nb_moteurs").alias("navire_nb_moteurs"))
        pe = self.wh.preferred_engine.select(F.col("navire_id").alias("_pe"),
                                             F.col("marque").alias("marque_moteur_principal"),
                                             F.col("carburant").alias("carburant_moteur_principal"))
        j = left_lookup(j, v, "navire_id", "_v", "campagne_id", self.wh.unique_ids)
        j = left_lookup(j, pe, "navire_id", "_pe", "campagne_id", unique=True)
        start = key_to_date(F.coalesce("temps_debut_key", F.lit(-1)))
        return j.select(
            "campagne_id", "frais_id", F.col("libelle").alias("nature_frais"), "montant",
            F.year(start).alias("annee"), F.month(start).alias("mois"), "capitaine_id", "jours_mer",
            "navire_id", "navire_categorie_navigation", "navire_nb_moteurs",
            "marque_moteur_principal", "carburant_moteur_principal")
