-- Mean calendar-year age of active captains with a known birth date on 2026-06-30.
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
)
SELECT CAST(avg(age) AS DOUBLE) AS mean_age, CAST(count(age) AS BIGINT) AS aged_captains FROM people
