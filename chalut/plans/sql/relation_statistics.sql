-- Non-null, matched and orphan counts for the eight staging references.
WITH engines AS (SELECT navire_id FROM (SELECT navire_id, unnest(moteurs) AS m FROM navire_peche_anonymise)),
fisheries AS (SELECT carte_id FROM (SELECT carte_id, unnest(carte_pecherie_specifique_details) AS f
                                    FROM pecheur_anonymise)),
zones AS (SELECT capture_id FROM (SELECT capture_id, unnest(capture_zone_details) AS z FROM capture_peche)),
e AS (SELECT campagne_id, campagne_frais_details[1] AS o FROM campagne_peche WHERE len(campagne_frais_details) > 0),
expenses AS (
    SELECT campagne_id, frais_id FROM (
        SELECT campagne_id, 'mat' AS frais_id, o.mat AS v FROM e
        UNION ALL SELECT campagne_id, 'glace', o.glace FROM e UNION ALL SELECT campagne_id, 'vivre', o.vivre FROM e
        UNION ALL SELECT campagne_id, 'appats', o.appats FROM e UNION ALL SELECT campagne_id, 'divers', o.divers FROM e
        UNION ALL SELECT campagne_id, 'stockage', o.stockage FROM e
        UNION ALL SELECT campagne_id, 'carburant', o.carburant FROM e
        UNION ALL SELECT campagne_id, 'petit_mat', o.petit_mat FROM e
        UNION ALL SELECT campagne_id, 'lubrifiant', o.lubrifiant FROM e
        UNION ALL SELECT campagne_id, 'commerciaux', o.commerciaux FROM e
        UNION ALL SELECT campagne_id, 'exceptionnel', o.exceptionnel FROM e
        UNION ALL SELECT campagne_id, 'entretien_bateau', o.entretien_bateau FROM e
        UNION ALL SELECT campagne_id, 'entretien_moteur', o.entretien_moteur FROM e) WHERE v IS NOT NULL
), types(frais_id) AS (VALUES ('mat'), ('glace'), ('vivre'), ('appats'), ('divers'), ('stockage'),
    ('carburant'), ('petit_mat'), ('lubrifiant'), ('commerciaux'), ('exceptionnel'), ('entretien_bateau'),
    ('entretien_moteur')),
refs AS (
    SELECT 'pecheur_anonymise.carte_autorisation_navire_id' AS relation, carte_autorisation_navire_id AS v,
           carte_autorisation_navire_id IN (SELECT navire_id FROM navire_peche_anonymise) AS hit
    FROM pecheur_anonymise
    UNION ALL SELECT 'navire_moteur.navire_id', navire_id,
           navire_id IN (SELECT navire_id FROM navire_peche_anonymise) FROM engines
    UNION ALL SELECT 'carte_pecherie_specifique.carte_id', carte_id,
           carte_id IN (SELECT carte_id FROM pecheur_anonymise) FROM fisheries
    UNION ALL SELECT 'campagne_peche.campagne_carte_id', campagne_carte_id,
           campagne_carte_id IN (SELECT carte_id FROM pecheur_anonymise) FROM campagne_peche
    UNION ALL SELECT 'campagne_frais.campagne_id', campagne_id,
           campagne_id IN (SELECT campagne_id FROM campagne_peche) FROM expenses
    UNION ALL SELECT 'campagne_frais.frais_id', frais_id, frais_id IN (SELECT frais_id FROM types) FROM expenses
    UNION ALL SELECT 'capture_peche.capture_campagne_id', capture_campagne_id,
           capture_campagne_id IN (SELECT campagne_id FROM campagne_peche) FROM capture_peche
    UNION ALL SELECT 'capture_zone.capture_id', capture_id,
           capture_id IN (SELECT capture_id FROM capture_peche) FROM zones
)
SELECT relation, CAST(count(v) AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND hit) AS BIGINT) AS matched,
       CAST(count(v) - count(*) FILTER (WHERE v IS NOT NULL AND hit) AS BIGINT) AS orphans
FROM refs GROUP BY relation
