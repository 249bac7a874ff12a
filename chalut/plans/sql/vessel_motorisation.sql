-- Known vessels with one, several or no recorded engines, with shares of all vessels.
WITH v AS (
    SELECT navire_id, trim(navire_annee_construction, ' ') AS y, moteurs FROM navire_peche_anonymise
), vy AS (
    SELECT navire_id,
           CASE WHEN regexp_full_match(y, '[+-]?[0-9]+')
                     AND TRY_CAST(y AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                THEN CAST(y AS INTEGER) END AS annee,
           coalesce(len(moteurs), 0) AS nb
    FROM v
), n AS (SELECT count(DISTINCT navire_id) AS total FROM vy),
g AS (
    SELECT 'Un moteur' AS motorisation, count(DISTINCT navire_id) FILTER (WHERE nb = 1) AS vessels FROM vy
    UNION ALL SELECT 'Deux moteurs ou plus', count(DISTINCT navire_id) FILTER (WHERE nb >= 2) FROM vy
    UNION ALL SELECT 'Motorisation non renseignée', count(DISTINCT navire_id) FILTER (WHERE nb = 0) FROM vy
)
SELECT motorisation, CAST(vessels AS BIGINT) AS vessels,
       CASE WHEN total > 0 THEN 100.0 * vessels / total END AS share_pct
FROM g, n
