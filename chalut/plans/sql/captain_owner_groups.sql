-- Active captains who own their boat, have another owner, or an unknown owner.
WITH act AS (
    SELECT capitaine_id, patron_pecheur_id AS patron_id FROM pecheur_anonymise
    WHERE capitaine_id IS NOT NULL
      AND regexp_replace(carte_annee, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '2026'
      AND carte_autorisation_statut IS NULL
      AND carte_date_delivrance <= DATE '2026-06-30'
), n AS (SELECT count(DISTINCT capitaine_id) AS total FROM act),
g AS (
    SELECT 1 AS o, 'Capitaine = patron' AS situation,
           count(DISTINCT capitaine_id) FILTER (WHERE patron_id = capitaine_id) AS captains FROM act
    UNION ALL SELECT 2, 'Patron différent',
           count(DISTINCT capitaine_id) FILTER (WHERE patron_id IS NOT NULL AND patron_id <> capitaine_id) FROM act
    UNION ALL SELECT 3, 'Patron non renseigné',
           count(DISTINCT capitaine_id) FILTER (WHERE patron_id IS NULL) FROM act
)
SELECT situation, CAST(captains AS BIGINT) AS captains,
       CASE WHEN total > 0 THEN 100.0 * captains / total END AS share_pct
FROM g, n
