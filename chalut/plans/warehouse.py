"""Warehouse: a star constellation of 11 dimensions, 4 facts and 2 bridges.

Design: facts reference dimensions by business key, and NULL stands for the
unknown member. Because every staged reference is checked at load time, most
lookups reduce to projections, and the only fact-to-fact join is the trip
inheritance (licence, vessel, start date) that catches and expenses need.
Dimensions get surrogate keys only when the layer is written
(``keyed_dimensions``), where the key assignment is fixed by the write.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalut.functions.dates import date_key, duration_days
from chalut.functions.numbers import null_unless, safe_int
from chalut.functions.text import NOT_GIVEN_F, canonical_licence_type, clean_text, cut
from chalut.operators.keys import dense_keys, distinct_keys, left_lookup, one_per_key, with_unknown_member
from chalut.operators.modelling import attach_rollup, pick_preferred
from chalut.plans.staging import Staging

# Fixed calendar labels: French month names (January first), weekday names
# (Monday first) and southern-hemisphere seasons by month.
MONTH_NAMES = ["Janvier", "Février", "Mars", "Avril", "Mai", "Juin", "Juillet", "Août",
               "Septembre", "Octobre", "Novembre", "Décembre"]
WEEKDAY_NAMES = ["Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche"]
SEASONS = [((12, 1, 2), "Été"), ((3, 4, 5), "Automne"), ((6, 7, 8), "Hiver")]
OTHER_SEASON = "Printemps"

# Vessel length bands in metres: label and exclusive upper bound.
LENGTH_BANDS = [("Moins de 6 m", 6.0), ("6 à 10 m", 10.0), ("10 à 15 m", 15.0)]
LONGEST_BAND = "15 m et plus"
UNKNOWN_F = "Inconnue"
UNKNOWN_M = "Inconnu"
UNKNOWN_ZONE = "Zone inconnue"
MAIN_ENGINE = "Principale"

TRIP_MEASURES = ["campagne_recette", "campagne_depense", "campagne_benefice",
                 "campagne_rendement", "campagne_carburant_qte", "campagne_charges_sociales",
                 "campagne_jours_mer", "campagne_jours_peche", "campagne_nbre_equipage",
                 "campagne_salaire_matelots", "campagne_salaire_patron", "campagne_tonnage_epe",
                 "campagne_nbr_femme_abord"]
LICENCE_MEASURES = ["carte_benefice", "carte_depense", "carte_recette", "carte_rendement",
                    "carte_carburant_qte", "carte_tonnage_epe"]

DIMENSIONS = ["dim_calendar", "dim_municipality", "dim_person", "dim_licence", "dim_vessel",
              "dim_engine", "dim_species", "dim_technique", "dim_fishing_zone", "dim_grid_cell",
              "dim_fishery"]
FACTS = ["fact_licence", "fact_trip", "fact_catch", "fact_expense"]
BRIDGES = ["bridge_catch_zone", "bridge_licence_fishery"]
TABLES = DIMENSIONS + FACTS + BRIDGES


def species_product(produit: Column) -> Column:
    """The product part of the species grain: the first 400 characters."""
    return cut(produit, 400)


def technique_pair(technique: Column, transformation: Column) -> tuple[Column, Column]:
    """The technique grain: the first 200 characters of each side, untrimmed."""
    return cut(technique, 200), cut(transformation, 200)


class Warehouse:
    """Lazy builders of every warehouse table from a staging layer."""

    def __init__(self, staging: Staging):
        self.staging = staging
        self.spark = staging.spark

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @property
    def unique_ids(self) -> bool:
        """Whether vessel, licence, trip and catch ids are known to occur once each."""
        return self.staging.unique_ids

    def count_ids(self, column: str) -> Column:
        """The number of different ids in a table with one row for each; without a repeated id, no shuffle is needed to tell."""
        return F.count(column) if self.unique_ids else F.count_distinct(column)

    # ---- dimensions ------------------------------------------------------

    @cached_property
    def dim_calendar(self) -> DataFrame:
        """One row per day of 1990-2050 plus the unknown day (key -1)."""
        days = self.spark.range(1).select(F.explode(F.sequence(
            F.lit("1990-01-01").cast("date"), F.lit("2050-12-31").cast("date"))).alias("date_id"))
        month = F.month("date_id")
        season = F.lit(OTHER_SEASON)
        for months, label in reversed(SEASONS):
            season = F.when(month.isin(*months), F.lit(label)).otherwise(season)
        real = days.select(
            date_key("date_id").alias("temps_key"), "date_id",
            F.dayofmonth("date_id").alias("jour"), month.alias("mois"),
            F.quarter("date_id").alias("trimestre"), F.year("date_id").alias("annee"),
            F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month).alias("libelle_mois"),
            F.element_at(F.array(*[F.lit(d) for d in WEEKDAY_NAMES]),
                         F.weekday("date_id") + 1).alias("jour_semaine"),
            season.alias("saison"))
        return with_unknown_member(real, {"temps_key": -1, "libelle_mois": UNKNOWN_M,
                                          "jour_semaine": UNKNOWN_M, "saison": UNKNOWN_M})

    @cached_property
    def dim_municipality(self) -> DataFrame:
        """Distinct trimmed, non-blank municipality names of the three licence columns."""
        lic = self.staging.licences
        names = lic.select(F.explode(F.array(
            clean_text("capitaine_commune"), clean_text("patron_pecheur_commune"),
            clean_text("carte_autorisation_commune"))).alias("commune"))
        distinct = names.where(F.col("commune").isNotNull()).distinct()
        keyed = dense_keys(distinct, "commune_key", ["commune"]).select("commune_key", "commune")
        return with_unknown_member(keyed, {"commune": NOT_GIVEN_F}, key_col="commune_key")

    @cached_property
    def dim_person(self) -> DataFrame:
        """One row per captain or owner id, attributes consolidated by maximum."""
        lic = self.staging.licences
        roles = lic.select(
            F.explode(F.array(
                F.struct(F.col("capitaine_id").alias("pid"), F.col("capitaine_commune").alias("c"),
                         F.col("capitaine_date_naissance").alias("b"),
                         F.col("capitaine_sexe").alias("s"), F.lit(True).alias("cap")),
                F.struct(F.col("patron_pecheur_id").alias("pid"),
                         F.col("patron_pecheur_commune").alias("c"),
                         F.col("patron_pecheur_date_naissance").alias("b"),
                         F.col("patron_pecheur_sexe").alias("s"), F.lit(False).alias("cap")))
            ).alias("r")).select("r.*").where(F.col("pid").isNotNull())
        persons = roles.groupBy(F.col("pid").alias("personne_id")).agg(
            F.max(clean_text("c")).alias("commune"),
            F.max("b").alias("date_naissance"),
            F.max("s").alias("sexe"),
            F.bool_or("cap").alias("est_capitaine"),
            F.bool_or(~F.col("cap")).alias("est_patron"))
        birth_year = F.year("date_naissance")
        persons = persons.select(
            "personne_id", "commune", "date_naissance",
            null_unless(birth_year, birth_year.between(1900, 2030)).alias("annee_naissance"),
            "sexe", "est_capitaine", "est_patron")
        return with_unknown_member(persons, {"sexe": UNKNOWN_M, "est_capitaine": False,
                                             "est_patron": False})

    @cached_property
    def dim_licence(self) -> DataFrame:
        """One row per licence: canonical type, years, status, authorisation municipality."""
        lic = self.staging.licences
        real = lic.select(
            "carte_id",
            canonical_licence_type("carte_type").alias("carte_type"),
            F.col("carte_type").alias("carte_type_source"),
            "carte_annee", "carte_renouvellement", "carte_autorisation_statut",
            "carte_autorisation_annee",
            clean_text("carte_autorisation_commune").alias("commune"),
            "carte_autorisation_province")
        return with_unknown_member(real, {"carte_type": UNKNOWN_M})

    @cached_property
    def dim_vessel(self) -> DataFrame:
        """One row per vessel: parsed build year, valid length and tonnage, band, engine count."""
        v = self.staging.vessels
        length = null_unless("navire_longueur", F.col("navire_longueur") > 0)
        band = F.when(length.isNull(), F.lit(UNKNOWN_F))
        for label, upper in LENGTH_BANDS:
            band = band.when(length < upper, F.lit(label))
        band = band.otherwise(F.lit(LONGEST_BAND))
        base = v.select(
            "navire_id",
            safe_int("navire_annee_construction").alias("annee_construction"),
            length.alias("longueur"), band.alias("tranche_longueur"),
            null_unless("navire_jauge_brute", F.col("navire_jauge_brute") > 0).alias("jauge_brute"),
            F.col("navire_origine").alias("origine"), "categorie_navigation", "materiau",
            "constructeur")
        real = attach_rollup(base, self.staging.engines, "navire_id", "navire_id",
                             [F.count(F.lit(1)).cast("int").alias("nb_moteurs")],
                             zero_fill=["nb_moteurs"])
        return with_unknown_member(real, {"tranche_longueur": UNKNOWN_F, "nb_moteurs": 0})

    @cached_property
    def dim_engine(self) -> DataFrame:
        """One row per engine with its vessel, and usage, brand and fuel cut to length."""
        e = self.staging.engines
        real = e.select("moteur_id", "navire_id", cut("usage", 200).alias("usage_moteur"),
                        cut("marque", 200).alias("marque"), cut("carburant", 60).alias("carburant"))
        return with_unknown_member(real, {"usage_moteur": UNKNOWN_M, "marque": UNKNOWN_F,
                                          "carburant": UNKNOWN_M})

    @cached_property
    def dim_species(self) -> DataFrame:
        """One row per (category code, product) seen in catches."""
        c = self.staging.catches.where(F.col("capture_categorie_code").isNotNull())
        real = c.groupBy(F.col("capture_categorie_code").alias("categorie_code"),
                         species_product(F.col("capture_produit")).alias("produit")).agg(
            F.max("capture_categorie_nom").alias("categorie_nom"),
            F.max("capture_categorie_seuil_fiabilite70").alias("seuil_fiab70"),
            F.max("capture_categorie_seuil_fiabilite95").alias("seuil_fiab95"))
        return with_unknown_member(real, {"categorie_nom": UNKNOWN_F, "produit": UNKNOWN_M})

    @cached_property
    def dim_technique(self) -> DataFrame:
        """Distinct (technique, processing) pairs with one known side, plus the unknown pair."""
        c = self.staging.catches
        tech, transf = technique_pair(F.col("capture_technique"), F.col("capture_transformation"))
        real = (c.select(tech.alias("technique"), transf.alias("transformation"))
                 .where(F.col("technique").isNotNull() | F.col("transformation").isNotNull())
                 .distinct().withColumn("unknown", F.lit(False)))
        unknown = self.spark.range(1).select(F.lit(UNKNOWN_F).alias("technique"),
                                             F.lit(UNKNOWN_F).alias("transformation"),
                                             F.lit(True).alias("unknown"))
        return real.unionByName(unknown)

    @cached_property
    def _zone_cells(self) -> DataFrame:
        """Per grid zone id: municipalities of its cells (by cell id) and summed area."""
        g = self.staging.grid
        commune = F.when(F.col("carroyage_commune").isNotNull(),
                         F.struct("carroyage_id", "carroyage_commune"))
        listed = F.transform(F.array_sort(F.collect_list(commune)), lambda x: x["carroyage_commune"])
        return g.groupBy(F.col("coarroyage_zone_peche_id").alias("zone_peche_id")).agg(
            F.when(F.size(listed) > 0, F.array_join(listed, ", ")).alias("communes"),
            F.sum("carroyage_superficie_nv_carroyage_km2").cast("double").alias("superficie_km2"))

    @cached_property
    def dim_fishing_zone(self) -> DataFrame:
        """Zones seen in catches: greatest label, grid municipalities and area."""
        z = self.staging.catch_zones.where(F.col("zone_peche_id").isNotNull())
        seen = z.groupBy("zone_peche_id").agg(F.max("label").alias("label"))
        real = seen.join(self._zone_cells, "zone_peche_id", "left").select(
            "zone_peche_id", "label", "communes", "superficie_km2")
        return with_unknown_member(real, {"label": UNKNOWN_ZONE})

    @cached_property
    def dim_grid_cell(self) -> DataFrame:
        """One row per grid cell with the zone it belongs to, when that zone is seen in catches."""
        g = self.staging.grid
        zones = (self.dim_fishing_zone.where(F.col("zone_peche_id").isNotNull())
                 .select(F.col("zone_peche_id").alias("_z"), F.lit(True).alias("_seen")))
        return g.join(zones, g["coarroyage_zone_peche_id"] == zones["_z"], "left").select(
            "carroyage_id", F.col("carroyage_commune").alias("commune"),
            F.col("carroyage_eth").alias("eth"), F.col("carroyage_zone_peche").alias("zone_ancienne"),
            F.col("carroyage_nouvelle_zone_peche").alias("zone_nouvelle"),
            F.col("coarroyage_zone_peche_id").alias("zone_peche_id_associe"),
            F.when(F.col("_seen"), F.col("coarroyage_zone_peche_id")).alias("zone_peche_id"),
            F.col("carroyage_superficie_nv_carroyage_km2").cast("double").alias("superficie_km2"))

    @cached_property
    def dim_fishery(self) -> DataFrame:
        """One row per specific-fishery code, each attribute consolidated by maximum."""
        f = self.staging.fisheries
        real = f.groupBy("code").agg(
            F.max(F.trim("nom")).alias("nom"), F.max("zone").alias("zone"),
            F.max("taille").alias("taille_mini"), F.max("periode").alias("periode"),
            F.max("quantite").alias("quota"))
        return with_unknown_member(real, {"nom": UNKNOWN_F})

    # ---- facts -----------------------------------------------------------

    @cached_property
    def fact_licence(self) -> DataFrame:
        """One row per licence: issue date key, captain, owner, vessel, captain's municipality."""
        lic = self.staging.licences
        return lic.select(
            "carte_id", date_key("carte_date_delivrance").alias("temps_delivrance_key"),
            "capitaine_id", F.col("patron_pecheur_id").alias("patron_id"),
            F.col("carte_autorisation_navire_id").alias("navire_id"),
            clean_text("capitaine_commune").alias("commune"),
            *LICENCE_MEASURES,
            null_unless("carte_maree", F.col("carte_maree") >= 0).alias("carte_maree"))

    @cached_property
    def _trip_base(self) -> DataFrame:
        """Staged trips with their licence's vessel and captain (one join on the licence id)."""
        t = self.staging.trips
        lic = self.staging.licences.select(
            F.col("carte_id").alias("_carte"), F.col("carte_autorisation_navire_id").alias("navire_id"),
            "capitaine_id")
        return left_lookup(t, lic, "campagne_carte_id", "_carte", "campagne_id", self.unique_ids).select(
            "campagne_id", F.col("campagne_carte_id").alias("carte_id"), "navire_id", "capitaine_id",
            date_key("campagne_date_debut").alias("temps_debut_key"),
            date_key("campagne_date_fin").alias("temps_fin_key"),
            duration_days("campagne_date_debut", "campagne_date_fin").alias("duree_jours"),
            *TRIP_MEASURES)

    @cached_property
    def fact_trip(self) -> DataFrame:
        """One row per trip: licence, inherited vessel, date keys, duration and measures."""
        return self._trip_base.drop("capitaine_id")

    @cached_property
    def _catch_grain(self) -> DataFrame:
        """Catches projected to their species and technique grain and measures (no join)."""
        c = self.staging.catches
        code = F.col("capture_categorie_code")
        tech, transf = technique_pair(F.col("capture_technique"), F.col("capture_transformation"))
        unknown_tech = tech.isNull() & transf.isNull()
        return c.select(
            "capture_id", F.col("capture_campagne_id").alias("campagne_id"),
            code.alias("species_code"),
            F.when(code.isNotNull(), species_product(F.col("capture_produit"))).alias("species_product"),
            tech.alias("technique"), transf.alias("transformation"),
            unknown_tech.alias("unknown_technique"),
            "capture_nombre", "capture_poids_entier_total", "capture_poids_transf_total",
            "capture_valeurxpf")

    @cached_property
    def fact_catch(self) -> DataFrame:
        """One row per catch line, inheriting licence, vessel and start date from its trip."""
        c = self._catch_grain
        t = self.fact_trip.select(F.col("campagne_id").alias("_trip"), "carte_id", "navire_id",
                                  F.col("temps_debut_key").alias("temps_key"))
        out = left_lookup(c, t, "campagne_id", "_trip", "capture_id", self.unique_ids)
        return out.select(
            "capture_id", "campagne_id", "carte_id", "navire_id",
            F.coalesce("temps_key", F.lit(-1)).alias("temps_key"),
            "species_code", "species_product", "technique", "transformation", "unknown_technique",
            "capture_nombre", "capture_poids_entier_total", "capture_poids_transf_total",
            "capture_valeurxpf")

    @cached_property
    def fact_expense(self) -> DataFrame:
        """One row per (trip, expense type) with the label and the trip's inherited keys."""
        labelled = self._expense_rows
        t = self.fact_trip.select(F.col("campagne_id").alias("_trip"), "carte_id", "navire_id",
                                  F.col("temps_debut_key").alias("temps_key"))
        t = t if self.unique_ids else one_per_key(t, "_trip")
        out = labelled.join(t, labelled["campagne_id"] == t["_trip"], "left")
        return out.select("campagne_id", "frais_id", "libelle", "montant", "carte_id", "navire_id",
                          F.coalesce("temps_key", F.lit(-1)).alias("temps_key"))

    @cached_property
    def _expense_rows(self) -> DataFrame:
        """Staged expenses with their type label (a broadcast lookup in the 13-row seed)."""
        e = self.staging.expenses
        return e.join(F.broadcast(self.staging.expense_types), "frais_id", "inner").select(
            "campagne_id", "frais_id", "libelle", "montant")

    # ---- bridges ---------------------------------------------------------

    @property
    def zone_links(self) -> DataFrame:
        """(capture_id, zone_peche_id) of catches with a zone; pairs may repeat."""
        return self.staging.catch_zones.select("capture_id", "zone_peche_id").where(F.col("zone_peche_id").isNotNull())

    @cached_property
    def zoned_catches(self) -> DataFrame:
        """One row per catch having a zone, with its distinct zone ids."""
        z = self.staging.catch_zones.where(F.col("zone_peche_id").isNotNull())
        return z.groupBy("capture_id").agg(
            F.array_distinct(F.collect_list("zone_peche_id")).alias("_zones"))

    @cached_property
    def bridge_catch_zone(self) -> DataFrame:
        """Each catch linked to its distinct zones with factor 1/n (one shuffle by catch id)."""
        per_catch = self.zoned_catches
        n = F.size("_zones")
        return per_catch.select("capture_id", F.explode("_zones").alias("zone_peche_id"),
                                n.cast("int").alias("nb_zones"),
                                (F.lit(1.0) / n.cast("double")).alias("facteur"))

    @cached_property
    def bridge_licence_fishery(self) -> DataFrame:
        """Distinct (licence, fishery code) pairs."""
        return self.staging.fisheries.select("carte_id", "code").distinct()

    # ---- views shared by marts and indicators ------------------------------

    @cached_property
    def preferred_engine(self) -> DataFrame:
        """Per vessel: the main engine with the smallest id, else the engine with the smallest id."""
        e = self.dim_engine.where(F.col("moteur_id").isNotNull())
        return pick_preferred(e, "navire_id",
                              [F.when(F.col("usage_moteur") == MAIN_ENGINE, 0).otherwise(1),
                               F.col("moteur_id")], ["marque", "carburant"])

    # ---- keyed layer -----------------------------------------------------

    def keyed_dimensions(self) -> dict[str, DataFrame]:
        """Dimensions with surrogate keys for storage: -1 for the unknown member.

        The calendar is keyed by date and municipalities by name order; other
        dimensions get positive distinct keys fixed by the write.
        """
        out = {"dim_calendar": self.dim_calendar, "dim_municipality": self.dim_municipality}
        key_names = {"dim_person": ("personne_key", "personne_id"),
                     "dim_licence": ("carte_key", "carte_id"),
                     "dim_vessel": ("navire_key", "navire_id"),
                     "dim_engine": ("moteur_key", "moteur_id"),
                     "dim_species": ("espece_key", "categorie_code"),
                     "dim_technique": ("technique_key", "unknown"),
                     "dim_fishing_zone": ("zone_peche_key", "zone_peche_id"),
                     "dim_fishery": ("pecherie_key", "code")}
        for name, (key, marker) in key_names.items():
            df = self.table(name)
            unknown = F.col(marker) if marker == "unknown" else F.col(marker).isNull()
            keyed = distinct_keys(df, "_k")
            out[name] = keyed.select(
                F.when(unknown, F.lit(-1)).otherwise(F.col("_k")).alias(key), *df.columns)
        out["dim_grid_cell"] = self.dim_grid_cell
        return out
