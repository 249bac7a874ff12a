-- One row per trip and expense type with period, captain, days at sea, vessel and
-- the preferred engine (main engine with the smallest id, else the smallest id).
WITH types(frais_id, libelle) AS (VALUES
    ('mat', 'Matériel'), ('glace', 'Glace'), ('vivre', 'Vivres'), ('appats', 'Appâts'),
    ('divers', 'Divers'), ('stockage', 'Stockage'), ('carburant', 'Carburant'),
    ('petit_mat', 'Petit matériel'), ('lubrifiant', 'Lubrifiant'), ('commerciaux', 'Frais commerciaux'),
    ('exceptionnel', 'Frais exceptionnels'), ('entretien_bateau', 'Entretien du bateau'),
    ('entretien_moteur', 'Entretien du moteur')
), e AS (
    SELECT campagne_id, campagne_frais_details[1] AS o FROM campagne_peche
    WHERE len(campagne_frais_details) > 0
), rows AS (
    SELECT * FROM (
        SELECT campagne_id, 'mat' AS frais_id, o.mat AS montant FROM e
        UNION ALL SELECT campagne_id, 'glace', o.glace FROM e
        UNION ALL SELECT campagne_id, 'vivre', o.vivre FROM e
        UNION ALL SELECT campagne_id, 'appats', o.appats FROM e
        UNION ALL SELECT campagne_id, 'divers', o.divers FROM e
        UNION ALL SELECT campagne_id, 'stockage', o.stockage FROM e
        UNION ALL SELECT campagne_id, 'carburant', o.carburant FROM e
        UNION ALL SELECT campagne_id, 'petit_mat', o.petit_mat FROM e
        UNION ALL SELECT campagne_id, 'lubrifiant', o.lubrifiant FROM e
        UNION ALL SELECT campagne_id, 'commerciaux', o.commerciaux FROM e
        UNION ALL SELECT campagne_id, 'exceptionnel', o.exceptionnel FROM e
        UNION ALL SELECT campagne_id, 'entretien_bateau', o.entretien_bateau FROM e
        UNION ALL SELECT campagne_id, 'entretien_moteur', o.entretien_moteur FROM e
    ) WHERE montant IS NOT NULL
), trip AS (
    SELECT t.campagne_id, l.capitaine_id, l.carte_autorisation_navire_id AS navire_id,
           t.campagne_jours_mer AS jours_mer,
           CASE WHEN year(t.campagne_date_debut) BETWEEN 1990 AND 2050 THEN t.campagne_date_debut END AS d0
    FROM campagne_peche t LEFT JOIN pecheur_anonymise l ON l.carte_id = t.campagne_carte_id
), eng AS (
    SELECT navire_id, m.id AS moteur_id, substr(m.usage, 1, 200) AS usage_moteur,
           substr(m.marque, 1, 200) AS marque, substr(m.carburant, 1, 60) AS carburant
    FROM (SELECT navire_id, unnest(moteurs) AS m FROM navire_peche_anonymise)
), pref AS (
    SELECT navire_id, marque, carburant FROM (
        SELECT *, row_number() OVER (PARTITION BY navire_id
            ORDER BY CASE WHEN usage_moteur = 'Principale' THEN 0 ELSE 1 END, moteur_id) AS rn
        FROM eng WHERE moteur_id IS NOT NULL) WHERE rn = 1
), vessel AS (
    SELECT v.navire_id, v.categorie_navigation,
           CAST((SELECT count(*) FROM eng WHERE eng.navire_id = v.navire_id) AS INTEGER) AS nb
    FROM navire_peche_anonymise v
)
SELECT r.campagne_id, r.frais_id, types.libelle AS nature_frais, r.montant,
       CAST(year(trip.d0) AS INTEGER) AS annee, CAST(month(trip.d0) AS INTEGER) AS mois,
       trip.capitaine_id, trip.jours_mer, trip.navire_id,
       vessel.categorie_navigation AS navire_categorie_navigation, vessel.nb AS navire_nb_moteurs,
       pref.marque AS marque_moteur_principal, pref.carburant AS carburant_moteur_principal
FROM rows r JOIN types ON types.frais_id = r.frais_id
LEFT JOIN trip ON trip.campagne_id = r.campagne_id
LEFT JOIN vessel ON vessel.navire_id = trip.navire_id
LEFT JOIN pref ON pref.navire_id = trip.navire_id
