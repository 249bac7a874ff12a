-- Catch weight allocated to zone labels, by start month of the trip (NULL: undated).
WITH z AS (
    SELECT capture_id, z.zone_peche_id AS zid, z.label
    FROM (SELECT capture_id, unnest(capture_zone_details) AS z FROM capture_peche)
), pairs AS (SELECT DISTINCT capture_id, zid FROM z WHERE zid IS NOT NULL),
bridge AS (SELECT capture_id, zid, 1.0 / count(*) OVER (PARTITION BY capture_id) AS f FROM pairs),
labels AS (SELECT zid, max(label) AS label FROM z WHERE zid IS NOT NULL GROUP BY 1)
SELECT coalesce(labels.label, 'Zone inconnue') AS label,
       CAST(CASE WHEN year(t.campagne_date_debut) BETWEEN 1990 AND 2050
                 THEN date_trunc('month', t.campagne_date_debut) END AS DATE) AS month,
       sum(b.f * coalesce(c.capture_poids_entier_total, 0.0)) AS weight,
       CAST(count(DISTINCT b.capture_id) AS BIGINT) AS catches
FROM bridge b JOIN capture_peche c ON c.capture_id = b.capture_id
LEFT JOIN labels ON labels.zid = b.zid
LEFT JOIN campagne_peche t ON t.campagne_id = c.capture_campagne_id
GROUP BY 1, 2
