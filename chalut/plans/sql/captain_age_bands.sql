SELECT * FROM (
-- Active captains per age band, unknown ages counted separately.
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
), bands(ordinal, band, lo, hi) AS (VALUES
    (1, 'Moins de 30 ans', 0, 29), (2, '30 à 44 ans', 30, 44), (3, '45 à 59 ans', 45, 59),
    (4, '60 ans et plus', 60, 200))
SELECT ordinal, band, CAST((SELECT count(*) FROM people WHERE age BETWEEN lo AND hi) AS BIGINT) AS captains
FROM bands
UNION ALL SELECT 5, 'Non renseigné', CAST((SELECT count(*) FROM people WHERE age IS NULL) AS BIGINT)
) ORDER BY ordinal
