-- Distinct trimmed, non-blank municipality names of the three licence columns,
-- keyed 1..n in code-point order, plus the unknown member -1.
WITH names AS (
    SELECT trim(capitaine_commune, ' ') AS commune FROM pecheur_anonymise
    UNION SELECT trim(patron_pecheur_commune, ' ') FROM pecheur_anonymise
    UNION SELECT trim(carte_autorisation_commune, ' ') FROM pecheur_anonymise
)
SELECT CAST(row_number() OVER (ORDER BY commune COLLATE "binary") AS BIGINT) AS commune_key, commune
FROM names WHERE commune IS NOT NULL AND commune <> ''
UNION ALL SELECT -1, 'Non renseignée'
