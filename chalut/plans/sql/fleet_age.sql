-- Mean age over build years 1950-2026, with kept, missing and rejected counts.
WITH v AS (
    SELECT navire_id, trim(navire_annee_construction, ' ') AS y, moteurs FROM navire_peche_anonymise
), vy AS (
    SELECT navire_id,
           CASE WHEN regexp_full_match(y, '[+-]?[0-9]+')
                     AND TRY_CAST(y AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                THEN CAST(y AS INTEGER) END AS annee,
           coalesce(len(moteurs), 0) AS nb
    FROM v
)
SELECT CAST(avg(CASE WHEN annee BETWEEN 1950 AND 2026 THEN 2026 - annee END) AS DOUBLE) AS mean_age,
       CAST(count(*) FILTER (WHERE annee BETWEEN 1950 AND 2026) AS BIGINT) AS kept,
       CAST(count(*) FILTER (WHERE annee IS NULL) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE annee IS NOT NULL AND annee NOT BETWEEN 1950 AND 2026) AS BIGINT) AS rejected
FROM vy
