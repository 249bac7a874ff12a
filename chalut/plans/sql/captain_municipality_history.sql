-- Periods of each captain's municipality, from licence issue dates.
WITH day AS (
    SELECT capitaine_id, carte_date_delivrance AS d, max(c) AS commune
    FROM (SELECT *, upper(regexp_replace(capitaine_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS c FROM pecheur_anonymise)
    WHERE capitaine_id IS NOT NULL AND carte_date_delivrance IS NOT NULL AND c NOT IN ('', 'NON RENSEIGNÉE') GROUP BY 1, 2
), move AS (
    SELECT * FROM (SELECT *, lag(commune) OVER (PARTITION BY capitaine_id ORDER BY d) AS old FROM day) WHERE commune IS DISTINCT FROM old
)
SELECT capitaine_id, commune, d AS valid_from, CAST(lead(d) OVER (PARTITION BY capitaine_id ORDER BY d) - INTERVAL 1 DAY AS DATE) AS valid_to FROM move
