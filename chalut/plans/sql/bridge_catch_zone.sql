-- Distinct (catch, zone) pairs with the catch's zone count and factor 1/n.
WITH pairs AS (
    SELECT DISTINCT capture_id, z.zone_peche_id
    FROM (SELECT capture_id, unnest(capture_zone_details) AS z FROM capture_peche)
    WHERE z.zone_peche_id IS NOT NULL
)
SELECT capture_id, zone_peche_id, CAST(count(*) OVER (PARTITION BY capture_id) AS INTEGER) AS nb_zones,
       1.0 / count(*) OVER (PARTITION BY capture_id) AS facteur
FROM pairs
