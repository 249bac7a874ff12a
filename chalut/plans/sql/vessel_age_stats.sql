-- Median age of kept vessels and the percentage aged 30 or more.
WITH v AS (
    SELECT navire_id, trim(navire_annee_construction, ' ') AS y, moteurs FROM navire_peche_anonymise
), vy AS (
    SELECT navire_id,
           CASE WHEN regexp_full_match(y, '[+-]?[0-9]+')
                     AND TRY_CAST(y AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                THEN CAST(y AS INTEGER) END AS annee,
           coalesce(len(moteurs), 0) AS nb
    FROM v
), ages AS (SELECT 2026 - annee AS age FROM vy WHERE annee BETWEEN 1950 AND 2026)
SELECT CAST(median(age) AS DOUBLE) AS median_age,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE age >= 30) / count(*) END AS pct_30_plus
FROM ages
