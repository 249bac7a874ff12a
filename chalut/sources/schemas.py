"""Declared schemas of the five source datasets and of the staging tables.

Schemas are fixed: readers keep the declared columns, give NULL for absent
ones and drop anything else.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S, D, DT, I, B, L = (T.StringType(), T.DoubleType(), T.DateType(), T.IntegerType(),
                     T.BooleanType(), T.LongType())
DEC = T.DecimalType(18, 8)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Field names of the single expense object of a trip, in declared order.
EXPENSE_FIELDS = ["mat", "glace", "vivre", "appats", "divers", "stockage", "carburant",
                  "petit_mat", "lubrifiant", "commerciaux", "exceptionnel",
                  "entretien_bateau", "entretien_moteur"]

ENGINE = _struct(("id", S), ("usage", S), ("marque", S), ("carburant", S))
FISHERY = _struct(("code", S), ("nom", S), ("zone", S), ("taille", S), ("periode", S),
                  ("quantite", S), ("description", S))
EXPENSES = _struct(*[(f, D) for f in EXPENSE_FIELDS])
ZONE = _struct(("zone_peche_id", S), ("label", S))

VESSELS = "navire_peche_anonymise"
LICENCES = "pecheur_anonymise"
TRIPS = "campagne_peche"
CATCHES = "capture_peche"
GRID = "carroyage_peche"
DATASETS = [VESSELS, LICENCES, TRIPS, CATCHES, GRID]

RAW_SCHEMAS: dict[str, T.StructType] = {
    VESSELS: _struct(
        ("navire_id", S), ("categorie_navigation", S), ("constructeur", S), ("materiau", S),
        ("navire_annee_construction", S), ("navire_origine", S), ("navire_jauge_brute", D),
        ("navire_longueur", D), ("row_hash", S), ("moteurs", T.ArrayType(ENGINE))),
    LICENCES: _struct(
        ("carte_id", S), ("carte_type", S), ("carte_annee", S), ("carte_autorisation_annee", S),
        ("carte_autorisation_commune", S), ("carte_autorisation_navire_id", S),
        ("carte_autorisation_province", S), ("carte_autorisation_statut", S), ("capitaine_id", S),
        ("capitaine_commune", S), ("capitaine_sexe", S), ("patron_pecheur_id", S),
        ("patron_pecheur_commune", S), ("patron_pecheur_sexe", S), ("row_hash", S),
        ("carte_date_delivrance", DT), ("carte_autorisation_date_delivrance", DT),
        ("capitaine_date_naissance", DT), ("patron_pecheur_date_naissance", DT),
        ("carte_benefice", D), ("carte_depense", D), ("carte_recette", D), ("carte_rendement", D),
        ("carte_carburant_qte", D), ("carte_tonnage_epe", D), ("carte_maree", I),
        ("carte_renouvellement", B),
        ("carte_pecherie_specifique_details", T.ArrayType(FISHERY))),
    TRIPS: _struct(
        ("campagne_id", S), ("campagne_carte_id", S), ("campagne_commentaire", S),
        ("campagne_instance_label", S), ("row_hash", S), ("campagne_date_debut", DT),
        ("campagne_date_fin", DT), ("campagne_benefice", D), ("campagne_depense", D),
        ("campagne_recette", D), ("campagne_rendement", D), ("campagne_carburant_qte", D),
        ("campagne_charges_sociales", D), ("campagne_jours_mer", D), ("campagne_jours_peche", D),
        ("campagne_nbre_equipage", D), ("campagne_salaire_matelots", D),
        ("campagne_salaire_patron", D), ("campagne_tonnage_epe", D), ("campagne_nbr_femme_abord", I),
        ("campagne_frais_details", T.ArrayType(EXPENSES))),
    CATCHES: _struct(
        ("capture_id", S), ("capture_campagne_id", S), ("capture_categorie_code", S),
        ("capture_categorie_nom", S), ("capture_categorie_poids_prix_moyen", S),
        ("capture_produit", S), ("capture_technique", S), ("capture_transformation", S),
        ("row_hash", S), ("capture_nombre", D), ("capture_poids_entier_total", D),
        ("capture_poids_transf_total", D), ("capture_valeurxpf", D),
        ("capture_categorie_capt_unit_effort_moyen", D), ("capture_categorie_seuil_fiabilite70", D),
        ("capture_categorie_seuil_fiabilite95", D), ("capture_categorie_nb_moy_camp_declaree", I),
        ("capture_zone_details", T.ArrayType(ZONE))),
    GRID: _struct(
        ("carroyage_id", L), ("carroyage_repartition_commune_ancien_carroyage", I),
        ("carroyage_commune", S), ("carroyage_eth", S), ("carroyage_zone_peche", S),
        ("carroyage_nouvelle_zone_peche", S), ("coarroyage_zone_peche_id", S), ("row_hash", S),
        ("carroyage_repartition_commune_nouveau_carroyage", D),
        ("carroyage_superficie_commune_associee_km2", DEC),
        ("carroyage_superficie_intersectee_km2", DEC),
        ("carroyage_superficie_nv_carroyage_km2", DEC)),
}

# Nested array of each parent dataset and the child table it becomes.
NESTED = {VESSELS: "moteurs", LICENCES: "carte_pecherie_specifique_details",
          TRIPS: "campagne_frais_details", CATCHES: "capture_zone_details"}


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` of the table must name a row of ``parent``.``parent_column``."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class StagedTable:
    """A flat staging table: columns, key, text length limits and references."""

    name: str
    key: tuple[str, ...]
    text_limits: dict[str, int] = field(default_factory=dict)
    references: tuple[Reference, ...] = ()


# Declared text lengths.
STAGED: dict[str, StagedTable] = {t.name: t for t in [
    StagedTable(VESSELS, ("navire_id",), {
        "navire_id": 255, "categorie_navigation": 4000, "constructeur": 4000, "materiau": 4000,
        "navire_annee_construction": 255, "navire_origine": 255, "row_hash": 255}),
    StagedTable(LICENCES, ("carte_id",), {
        "carte_id": 255, "carte_type": 255, "carte_annee": 255, "carte_autorisation_annee": 255,
        "carte_autorisation_commune": 4000, "carte_autorisation_navire_id": 255,
        "carte_autorisation_province": 4000, "carte_autorisation_statut": 255,
        "capitaine_id": 255, "capitaine_commune": 4000, "capitaine_sexe": 255,
        "patron_pecheur_id": 255, "patron_pecheur_commune": 4000, "patron_pecheur_sexe": 255},
        (Reference("carte_autorisation_navire_id", VESSELS, "navire_id"),)),
    StagedTable(TRIPS, ("campagne_id",), {
        "campagne_id": 255, "campagne_carte_id": 255, "campagne_commentaire": 255,
        "campagne_instance_label": 255, "row_hash": 255},
        (Reference("campagne_carte_id", LICENCES, "carte_id"),)),
    StagedTable(CATCHES, ("capture_id",), {
        "capture_id": 255, "capture_campagne_id": 255, "capture_categorie_code": 255,
        "capture_categorie_nom": 255, "capture_categorie_poids_prix_moyen": 255,
        "capture_produit": 4000, "capture_technique": 4000, "capture_transformation": 4000},
        (Reference("capture_campagne_id", TRIPS, "campagne_id"),)),
    StagedTable(GRID, ("carroyage_id",), {
        "carroyage_commune": 50, "carroyage_eth": 50, "carroyage_zone_peche": 50,
        "carroyage_nouvelle_zone_peche": 50, "coarroyage_zone_peche_id": 255, "row_hash": 255}),
    StagedTable("navire_moteur", ("moteur_id",), {
        "moteur_id": 255, "navire_id": 255, "usage": 4000, "marque": 4000, "carburant": 255},
        (Reference("navire_id", VESSELS, "navire_id"),)),
    StagedTable("carte_pecherie_specifique", ("carte_id", "code"), {
        "carte_id": 255, "code": 255, "nom": 4000, "zone": 4000, "taille": 4000,
        "periode": 4000, "quantite": 4000, "description": 4000},
        (Reference("carte_id", LICENCES, "carte_id"),)),
    StagedTable("campagne_frais", ("campagne_id", "frais_id"), {
        "campagne_id": 255, "frais_id": 255},
        (Reference("campagne_id", TRIPS, "campagne_id"), Reference("frais_id", "frais", "frais_id"))),
    StagedTable("capture_zone", ("capture_id", "zone_peche_id"), {
        "capture_id": 255, "zone_peche_id": 255, "label": 4000},
        (Reference("capture_id", CATCHES, "capture_id"),)),
    StagedTable("frais", ("frais_id",), {"frais_id": 255, "libelle": 255}),
]}

PARENT_OF_CHILD = {"navire_moteur": VESSELS, "carte_pecherie_specifique": LICENCES,
                   "campagne_frais": TRIPS, "capture_zone": CATCHES}
CHILD_OF_PARENT = {v: k for k, v in PARENT_OF_CHILD.items()}
STAGING_TABLES = [VESSELS, LICENCES, TRIPS, GRID, CATCHES, "navire_moteur",
                  "carte_pecherie_specifique", "frais", "campagne_frais", "capture_zone"]


def scalar_columns(dataset: str) -> list[str]:
    """Declared scalar (non-nested) columns of a source dataset, in declared order."""
    return [f.name for f in RAW_SCHEMAS[dataset].fields if f.name != NESTED.get(dataset)]
