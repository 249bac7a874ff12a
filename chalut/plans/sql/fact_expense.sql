-- One row per trip and non-null expense amount with the type label and inherited trip keys.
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
    SELECT campagne_id, frais_id, montant FROM (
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
    SELECT t.campagne_id, t.campagne_carte_id AS carte_id, l.carte_autorisation_navire_id AS navire_id,
           CASE WHEN year(t.campagne_date_debut) BETWEEN 1990 AND 2050
                THEN CAST(strftime(t.campagne_date_debut, '%Y%m%d') AS INTEGER) ELSE -1 END AS temps_key
    FROM campagne_peche t LEFT JOIN pecheur_anonymise l ON l.carte_id = t.campagne_carte_id
)
SELECT r.campagne_id, r.frais_id, types.libelle, r.montant, trip.carte_id, trip.navire_id,
       CAST(coalesce(trip.temps_key, -1) AS INTEGER) AS temps_key
FROM rows r JOIN types ON types.frais_id = r.frais_id
LEFT JOIN trip ON trip.campagne_id = r.campagne_id
