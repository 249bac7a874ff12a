-- Distinct status-free licence years (text up to '2026') per active captain: bands and mean.
WITH active AS (
    SELECT DISTINCT capitaine_id FROM pecheur_anonymise
    WHERE capitaine_id IS NOT NULL
      AND regexp_replace(carte_annee, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '2026'
      AND carte_autorisation_statut IS NULL
      AND carte_date_delivrance <= DATE '2026-06-30'
), person AS (
    SELECT pid, max(b) AS birth, max(s) AS sexe FROM (
        SELECT capitaine_id AS pid, capitaine_date_naissance AS b, capitaine_sexe AS s FROM pecheur_anonymise
        UNION ALL SELECT patron_pecheur_id, patron_pecheur_date_naissance, patron_pecheur_sexe
        FROM pecheur_anonymise) WHERE pid IS NOT NULL GROUP BY pid
), people AS (
    SELECT a.capitaine_id,
           CASE WHEN p.birth IS NOT NULL AND p.birth <= DATE '2026-06-30' THEN 2026 - year(p.birth) END AS age,
           p.sexe
    FROM active a LEFT JOIN person p ON p.pid = a.capitaine_id
), years AS (
    SELECT capitaine_id, regexp_replace(carte_annee, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS y
    FROM pecheur_anonymise
    WHERE capitaine_id IS NOT NULL AND carte_autorisation_statut IS NULL AND carte_annee IS NOT NULL
),
exp AS (
    SELECT a.capitaine_id, count(DISTINCT y) AS n
    FROM active a JOIN years ON years.capitaine_id = a.capitaine_id
    WHERE y <= '2026' GROUP BY 1
), bands(o, band, lo, hi) AS (VALUES (1, '1 an', 1, 1), (2, '2 ans', 2, 2), (3, '3 ans', 3, 3),
    (4, '4 ans', 4, 4), (5, '5 ans et plus', 5, 1000000))
SELECT band, CAST((SELECT count(*) FROM exp WHERE n BETWEEN lo AND hi) AS BIGINT) AS captains,
       CAST(NULL AS DOUBLE) AS mean_years
FROM bands
UNION ALL SELECT 'Moyenne', NULL, (SELECT CAST(avg(n) AS DOUBLE) FROM exp)
