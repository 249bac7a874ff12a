-- One row per zone element of each catch.
SELECT capture_id, z.zone_peche_id, z.label
FROM (SELECT capture_id, unnest(capture_zone_details) AS z FROM capture_peche)
