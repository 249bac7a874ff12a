"""Dirty source values: canonical types, parsed years, bands, merges, unknown members, refusals."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chalut.plans.staging import Staging, StagingRefused
from tests.rawdata import model, raw

D = dt.date


def test_licence_type_spellings(spark):
    # 'CÃ´tiÃ¨re' is a made-up double-encoded spelling of the accented word.
    types = ["Cotiere", "CÃ´tiÃ¨re", "Hauturiere", "côtière", "Haut-fond", " Cotiere"]
    m = model(spark, licences=[{"carte_id": f"L{i}", "carte_type": t} for i, t in enumerate(types)])
    got = {r.carte_type_source: r.carte_type for r in m.wh.dim_licence.collect() if r.carte_id}
    assert got == {"Cotiere": "Côtière", "CÃ´tiÃ¨re": "Côtière", "Hauturiere": "Hauturière",
                   "côtière": "côtière", "Haut-fond": "Hauturière", " Cotiere": " Cotiere"}


def test_build_years_and_length_bands(spark):
    years = [" 1998 ", "1998.0", "", "99999999999", "1998\t", "-12"]
    lengths = [0.0, 5.99, 6.0, 10.0, 15.0, None]
    vessels = [{"navire_id": f"N{i}", "navire_annee_construction": y, "navire_longueur": ln}
               for i, (y, ln) in enumerate(zip(years, lengths))]
    m = model(spark, vessels=vessels)
    got = {r.navire_id: (r.annee_construction, r.tranche_longueur)
           for r in m.wh.dim_vessel.collect() if r.navire_id}
    assert got == {"N0": (1998, "Inconnue"), "N1": (None, "Moins de 6 m"), "N2": (None, "6 à 10 m"),
                   "N3": (None, "10 à 15 m"), "N4": (None, "15 m et plus"), "N5": (-12, "Inconnue")}


def test_person_merges_roles(spark):
    licences = [
        {"carte_id": "L1", "capitaine_id": "P", "capitaine_commune": " Thio ",
         "capitaine_date_naissance": D(1970, 1, 1), "capitaine_sexe": "M"},
        {"carte_id": "L2", "capitaine_id": "Q", "patron_pecheur_id": "P",
         "patron_pecheur_commune": "Bourail", "patron_pecheur_sexe": "Masculin"},
        {"carte_id": "L3", "capitaine_id": "R", "capitaine_date_naissance": D(1850, 5, 5),
         "capitaine_commune": "   "},
    ]
    m = model(spark, licences=licences)
    people = {r.personne_id: r for r in m.wh.dim_person.collect()}
    p = people["P"]
    assert (p.commune, p.sexe, p.est_capitaine, p.est_patron) == ("Thio", "Masculin", True, True)
    assert people["R"].annee_naissance is None and people["R"].commune is None
    assert people[None].sexe == "Inconnu"
    communes = sorted(r.commune for r in m.wh.dim_municipality.collect())
    assert communes == ["Bourail", "Non renseignée", "Thio"]


def test_technique_pairs_and_unknown(spark):
    catches = [{"capture_id": "A", "capture_technique": "Casier"},
               {"capture_id": "B"},
               {"capture_id": "C", "capture_technique": "Casier", "capture_transformation": "Entier"}]
    m = model(spark, catches=catches)
    pairs = sorted((r.technique or "", r.transformation or "", r.unknown)
                   for r in m.wh.dim_technique.collect())
    assert pairs == [("Casier", "", False), ("Casier", "Entier", False), ("Inconnue", "Inconnue", True)]
    facts = {r.capture_id: (r.technique, r.transformation, r.unknown_technique)
             for r in m.wh.fact_catch.collect()}
    assert facts == {"A": ("Casier", None, False), "B": (None, None, True),
                     "C": ("Casier", "Entier", False)}


def test_trip_dates(spark):
    trips = [{"campagne_id": "T89", "campagne_date_debut": D(1989, 12, 30),
              "campagne_date_fin": D(1990, 1, 2)},
             {"campagne_id": "TR", "campagne_date_debut": D(2020, 5, 10),
              "campagne_date_fin": D(2020, 5, 1)},
             {"campagne_id": "T0", "campagne_date_debut": D(2020, 5, 10),
              "campagne_date_fin": D(2020, 5, 10)}]
    m = model(spark, trips=trips)
    got = {r.campagne_id: (r.temps_debut_key, r.temps_fin_key, r.duree_jours)
           for r in m.wh.fact_trip.collect()}
    assert got == {"T89": (-1, 19900102, 3), "TR": (20200510, 20200501, None),
                   "T0": (20200510, 20200510, 0)}
    perf = {r.campagne_id: (r.date_debut, r.duree_jours) for r in m.marts.mart_trip_performance.collect()}
    assert perf["T89"] == (None, 3)


def test_zone_factors(spark):
    catches = [{"capture_id": "A", "capture_zone_details": [
                   {"zone_peche_id": "1"}, {"zone_peche_id": "2"}, {"zone_peche_id": "3"}]},
               {"capture_id": "B", "capture_zone_details": []},
               {"capture_id": "C", "capture_zone_details": None}]
    m = model(spark, catches=catches)
    b = m.wh.bridge_catch_zone.collect()
    assert len(b) == 3 and all(r.capture_id == "A" and r.nb_zones == 3 for r in b)
    assert sum(r.facteur for r in b) == pytest.approx(1.0)


def test_trip_without_catches_and_catch_without_trip(spark):
    trips = [{"campagne_id": "T1"}, {"campagne_id": "T2"}]
    catches = [{"capture_id": "A", "capture_campagne_id": "T1", "capture_poids_entier_total": None},
               {"capture_id": "B", "capture_campagne_id": None, "capture_poids_entier_total": 3.0}]
    m = model(spark, trips=trips, catches=catches)
    perf = {r.campagne_id: (r.nombre_captures, r.poids_capture_total)
            for r in m.marts.mart_trip_performance.collect()}
    assert perf == {"T1": (1, None), "T2": (0, None)}
    assert {r.campagne_id for r in m.marts.mart_trip_catch.collect()} == {"T1"}


def test_preferred_engine(spark):
    vessels = [
        {"navire_id": "V1", "moteurs": [{"id": "E2", "usage": "Principale", "marque": "b2"},
                                        {"id": "E1", "usage": "Principale", "marque": "b1"},
                                        {"id": "E0", "usage": "Secours", "marque": "b0"}]},
        {"navire_id": "V2", "moteurs": [{"id": "E9", "usage": "Secours", "marque": "spare"}]},
    ]
    m = model(spark, vessels=vessels)
    got = {r.navire_id: r.marque for r in m.wh.preferred_engine.collect()}
    assert got == {"V1": "b1", "V2": "spare"}


def test_expense_unpivot_keeps_zero(spark):
    trips = [{"campagne_id": "T1", "campagne_frais_details": [{"mat": 0.0, "carburant": 12350.0}]},
             {"campagne_id": "T2", "campagne_frais_details": []},
             {"campagne_id": "T3"}]
    st = Staging.from_raw(spark, raw(spark, trips=trips))
    got = sorted((r.campagne_id, r.frais_id, r.montant) for r in st.expenses.collect())
    assert got == [("T1", "carburant", 12350.0), ("T1", "mat", 0.0)]


def test_two_expense_objects_refused(spark):
    trips = [{"campagne_id": "T1", "campagne_frais_details": [{"mat": 1.0}, {"mat": 2.0}]}]
    st = Staging.from_raw(spark, raw(spark, trips=trips))
    with pytest.raises(StagingRefused) as err:
        st.require_clean()
    assert any(v[1] == "several_expense_objects" for v in err.value.violations)


def test_duplicate_key_and_orphan_refused(spark):
    trips = [{"campagne_id": "T1", "campagne_carte_id": "missing"}, {"campagne_id": "T1"}]
    st = Staging.from_raw(spark, raw(spark, trips=trips))
    found = {(r.table_name, r.rule, r.column_name): r.violations for r in st.violations().collect()}
    assert found[("campagne_peche", "duplicate_key", "campagne_id")] == 1
    assert found[("campagne_peche", "orphan", "campagne_carte_id")] == 1
    with pytest.raises(StagingRefused):
        st.require_clean()


def test_over_long_text_refused(spark):
    trips = [{"campagne_id": "T1", "campagne_commentaire": "x" * 256}]
    st = Staging.from_raw(spark, raw(spark, trips=trips))
    found = {(r.table_name, r.rule, r.column_name) for r in st.violations().collect()}
    assert ("campagne_peche", "too_long", "campagne_commentaire") in found


def test_odd_tables_are_refused(spark, odd_dir):
    st = Staging.from_source(spark, odd_dir)
    rules = {(r.table_name, r.rule) for r in st.violations().collect()}
    assert ("campagne_peche", "duplicate_key") in rules
    with pytest.raises(StagingRefused):
        st.require_clean()


def test_lookups_preserve_row_counts(spark, sf0001):
    from chalut.plans.model import Model
    m = Model.from_source(spark, sf0001)
    assert m.wh.fact_catch.count() == m.staging.catches.count()
    assert m.wh.fact_trip.count() == m.staging.trips.count()
    assert m.marts.mart_trip_expense.count() == m.wh.fact_expense.count()
    bad = (m.wh.bridge_catch_zone.groupBy("capture_id").agg(F.sum("facteur").alias("s"))
           .where(F.abs(F.col("s") - 1) > 1e-9).count())
    assert bad == 0


def test_odd_violations_match_reference_sql(spark, odd_dir):
    from chalut import queries as q
    from chalut.oracle import oracle_queries
    from tests.compare import assert_same_rows, duckdb_rows
    got = [tuple(r) for r in q.staging_blocking_checks(spark, odd_dir).collect()]
    _, expected = duckdb_rows(oracle_queries()["staging_blocking_checks"], odd_dir)
    assert got, "the odd tables break blocking rules"
    assert_same_rows(got, expected, "staging_blocking_checks on odd tables")
