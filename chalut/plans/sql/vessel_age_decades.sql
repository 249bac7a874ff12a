-- Kept vessels per ten-year age band, dense from 0 to the oldest band.
WITH v AS (
    SELECT navire_id, trim(navire_annee_construction, ' ') AS y, moteurs FROM navire_peche_anonymise
), vy AS (
    SELECT navire_id,
           CASE WHEN regexp_full_match(y, '[+-]?[0-9]+')
                     AND TRY_CAST(y AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                THEN CAST(y AS INTEGER) END AS annee,
           coalesce(len(moteurs), 0) AS nb
    FROM v
), ages AS (SELECT CAST(floor((2026 - annee) / 10) AS INTEGER) AS k FROM vy
                       WHERE annee BETWEEN 1950 AND 2026),
ks AS (SELECT unnest(range(0, coalesce((SELECT max(k) FROM ages), 0) + 1)) AS k)
SELECT CAST(ks.k AS INTEGER) AS ordinal, printf('%d à %d ans', ks.k * 10, ks.k * 10 + 9) AS band,
       CAST((SELECT count(*) FROM ages WHERE ages.k = ks.k) AS BIGINT) AS vessels
FROM ks
ORDER BY ordinal
