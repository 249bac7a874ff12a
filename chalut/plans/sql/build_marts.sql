-- Row counts of the three trip marts.
WITH marts(table_name, row_count) AS (
    SELECT 'mart_trip_performance', count(*) FROM campagne_peche
    UNION ALL SELECT 'mart_trip_catch', count(*) FROM (
        SELECT DISTINCT capture_campagne_id, capture_categorie_code,
               CASE WHEN capture_categorie_code IS NOT NULL THEN substr(capture_produit, 1, 400) END
        FROM capture_peche WHERE capture_campagne_id IS NOT NULL)
    UNION ALL SELECT 'mart_trip_expense', count(*) FROM (
        SELECT unnest([o.mat, o.glace, o.vivre, o.appats, o.divers, o.stockage, o.carburant, o.petit_mat,
                       o.lubrifiant, o.commerciaux, o.exceptionnel, o.entretien_bateau, o.entretien_moteur]) AS v
        FROM (SELECT campagne_frais_details[1] AS o FROM campagne_peche WHERE len(campagne_frais_details) > 0))
        WHERE v IS NOT NULL
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM marts
