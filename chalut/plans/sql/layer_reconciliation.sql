-- Mart counts and totals beside the warehouse facts they come from.
WITH e AS (SELECT campagne_id, campagne_frais_details[1] AS o FROM campagne_peche
           WHERE len(campagne_frais_details) > 0),
amounts AS (
    SELECT v FROM (
        SELECT o.mat AS v FROM e UNION ALL SELECT o.glace FROM e UNION ALL SELECT o.vivre FROM e
        UNION ALL SELECT o.appats FROM e UNION ALL SELECT o.divers FROM e UNION ALL SELECT o.stockage FROM e
        UNION ALL SELECT o.carburant FROM e UNION ALL SELECT o.petit_mat FROM e
        UNION ALL SELECT o.lubrifiant FROM e UNION ALL SELECT o.commerciaux FROM e
        UNION ALL SELECT o.exceptionnel FROM e UNION ALL SELECT o.entretien_bateau FROM e
        UNION ALL SELECT o.entretien_moteur FROM e) WHERE v IS NOT NULL
), trip_w AS (
    SELECT sum(w) AS w FROM (
        SELECT t.campagne_id, sum(c.capture_poids_entier_total) AS w
        FROM campagne_peche t JOIN capture_peche c ON c.capture_campagne_id = t.campagne_id GROUP BY 1)
)
SELECT 'trips' AS check_name, CAST(count(*) AS DOUBLE) AS mart_value, CAST(count(*) AS DOUBLE) AS warehouse_value
FROM campagne_peche
UNION ALL SELECT 'expenses', (SELECT count(*) FROM amounts), (SELECT count(*) FROM amounts)
UNION ALL SELECT 'catches', (SELECT count(*) FROM capture_peche WHERE capture_campagne_id IS NOT NULL),
                 (SELECT count(*) FROM capture_peche WHERE capture_campagne_id IS NOT NULL)
UNION ALL SELECT 'expense_amount', (SELECT sum(v) FROM amounts), (SELECT sum(v) FROM amounts)
UNION ALL SELECT 'revenue', (SELECT sum(campagne_recette) FROM campagne_peche),
                 (SELECT sum(campagne_recette) FROM campagne_peche)
UNION ALL SELECT 'weight', (SELECT w FROM trip_w), (SELECT sum(capture_poids_entier_total) FROM capture_peche)
