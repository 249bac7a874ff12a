-- Percentage of catch lines with at least one zone.
WITH zoned AS (
    SELECT count(DISTINCT capture_id) AS n
    FROM (SELECT capture_id, unnest(capture_zone_details) AS z FROM capture_peche)
    WHERE z.zone_peche_id IS NOT NULL
), allc AS (SELECT count(DISTINCT capture_id) AS n FROM capture_peche)
SELECT CASE WHEN allc.n > 0 THEN 100.0 * zoned.n / allc.n END AS pct FROM zoned, allc
