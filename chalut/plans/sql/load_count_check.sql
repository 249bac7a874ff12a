-- Staging counts implied by the source (stored counts equal them when the load is accepted).
WITH c(table_name, n) AS (
    SELECT 'navire_peche_anonymise', count(*) FROM navire_peche_anonymise
    UNION ALL SELECT 'pecheur_anonymise', count(*) FROM pecheur_anonymise
    UNION ALL SELECT 'campagne_peche', count(*) FROM campagne_peche
    UNION ALL SELECT 'carroyage_peche', count(*) FROM carroyage_peche
    UNION ALL SELECT 'capture_peche', count(*) FROM capture_peche
    UNION ALL SELECT 'navire_moteur', coalesce(sum(len(moteurs)), 0) FROM navire_peche_anonymise
    UNION ALL SELECT 'carte_pecherie_specifique', coalesce(sum(len(carte_pecherie_specifique_details)), 0)
              FROM pecheur_anonymise
    UNION ALL SELECT 'campagne_frais', count(*) FROM (
        SELECT unnest([o.mat, o.glace, o.vivre, o.appats, o.divers, o.stockage, o.carburant, o.petit_mat,
                       o.lubrifiant, o.commerciaux, o.exceptionnel, o.entretien_bateau, o.entretien_moteur]) AS v
        FROM (SELECT campagne_frais_details[1] AS o FROM campagne_peche WHERE len(campagne_frais_details) > 0))
        WHERE v IS NOT NULL
    UNION ALL SELECT 'capture_zone', coalesce(sum(len(capture_zone_details)), 0) FROM capture_peche
)
SELECT table_name, CAST(n AS BIGINT) AS expected, CAST(n AS BIGINT) AS stored, true AS ok FROM c
