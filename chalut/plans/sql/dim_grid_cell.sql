-- One row per grid cell with its zone when that zone is seen in catches.
WITH seen AS (
    SELECT DISTINCT z.zone_peche_id
    FROM (SELECT unnest(capture_zone_details) AS z FROM capture_peche)
    WHERE z.zone_peche_id IS NOT NULL
)
SELECT g.carroyage_id, g.carroyage_commune AS commune, g.carroyage_eth AS eth,
       g.carroyage_zone_peche AS zone_ancienne, g.carroyage_nouvelle_zone_peche AS zone_nouvelle,
       g.coarroyage_zone_peche_id AS zone_peche_id_associe,
       s.zone_peche_id AS zone_peche_id,
       CAST(g.carroyage_superficie_nv_carroyage_km2 AS DOUBLE) AS superficie_km2
FROM carroyage_peche g LEFT JOIN seen s ON s.zone_peche_id = g.coarroyage_zone_peche_id
