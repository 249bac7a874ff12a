-- Per year: catches, weight and trips (trips without catches included) and ratios.
WITH trip AS (
    SELECT campagne_id,
           CASE WHEN year(campagne_date_debut) BETWEEN 1990 AND 2050 THEN year(campagne_date_debut) END AS annee
    FROM campagne_peche
), c AS (
    SELECT trip.annee, count(DISTINCT c.capture_id) AS catches,
           coalesce(sum(c.capture_poids_entier_total), 0.0) AS weight
    FROM capture_peche c JOIN trip ON trip.campagne_id = c.capture_campagne_id
    WHERE trip.annee IS NOT NULL GROUP BY 1
), t AS (SELECT annee, count(DISTINCT campagne_id) AS trips FROM trip WHERE annee IS NOT NULL GROUP BY 1)
SELECT CAST(coalesce(c.annee, t.annee) AS INTEGER) AS annee, CAST(coalesce(c.catches, 0) AS BIGINT) AS catches,
       coalesce(c.weight, 0.0) AS weight, CAST(coalesce(t.trips, 0) AS BIGINT) AS trips,
       CASE WHEN coalesce(t.trips, 0) > 0 THEN coalesce(c.catches, 0) / t.trips END AS catches_per_trip,
       CASE WHEN coalesce(t.trips, 0) > 0 THEN coalesce(c.weight, 0.0) / t.trips END AS weight_per_trip
FROM c FULL JOIN t ON t.annee = c.annee
ORDER BY annee
