-- Zones seen in catches with the greatest label, grid municipalities (by cell id) and area.
WITH z AS (
    SELECT c.capture_id, z.zone_peche_id, z.label
    FROM (SELECT capture_id, unnest(capture_zone_details) AS z FROM capture_peche) c
), seen AS (
    SELECT zone_peche_id, max(label) AS label FROM z WHERE zone_peche_id IS NOT NULL GROUP BY 1
), cells AS (
    SELECT coarroyage_zone_peche_id AS zone_peche_id,
           string_agg(carroyage_commune, ', ' ORDER BY carroyage_id) AS communes,
           CAST(sum(carroyage_superficie_nv_carroyage_km2) AS DOUBLE) AS superficie_km2
    FROM carroyage_peche GROUP BY 1
)
SELECT s.zone_peche_id, s.label, c.communes, c.superficie_km2
FROM seen s LEFT JOIN cells c ON c.zone_peche_id = s.zone_peche_id
UNION ALL SELECT NULL, 'Zone inconnue', NULL, NULL
