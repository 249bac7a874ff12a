-- Pairs of trips on one licence that cover the same days.
WITH t AS (SELECT campagne_carte_id AS carte_id, campagne_id AS id, campagne_date_debut AS s, campagne_date_fin AS e FROM campagne_peche
           WHERE campagne_carte_id IS NOT NULL AND campagne_date_debut <= campagne_date_fin)
SELECT a.carte_id, a.id AS trip_a, b.id AS trip_b, CAST(max(least(a.e, b.e) - greatest(a.s, b.s) + 1) AS INTEGER) AS days
FROM t a JOIN t b ON a.carte_id = b.carte_id AND a.id < b.id AND a.s < b.e AND b.s < a.e GROUP BY 1, 2, 3
