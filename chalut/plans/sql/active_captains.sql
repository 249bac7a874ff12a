-- Distinct captains holding an active licence on 2026-06-30.
SELECT CAST(count(DISTINCT capitaine_id) AS BIGINT) AS active_captains
FROM pecheur_anonymise
WHERE capitaine_id IS NOT NULL
  AND regexp_replace(carte_annee, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '2026'
  AND carte_autorisation_statut IS NULL
  AND carte_date_delivrance <= DATE '2026-06-30'
