-- Distinct active captains per captain municipality of their active licences.
SELECT coalesce(CASE WHEN trim(capitaine_commune, ' ') <> '' THEN trim(capitaine_commune, ' ') END,
                'Non renseignée') AS commune,
       CAST(count(DISTINCT capitaine_id) AS BIGINT) AS captains
FROM pecheur_anonymise
WHERE capitaine_id IS NOT NULL
  AND regexp_replace(carte_annee, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '2026'
  AND carte_autorisation_statut IS NULL
  AND carte_date_delivrance <= DATE '2026-06-30'
GROUP BY 1
ORDER BY captains DESC, commune
