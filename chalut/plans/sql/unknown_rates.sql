-- How often facts and the performance mart fall back to unknown members.
WITH trip AS (
    SELECT t.campagne_id, l.carte_id AS lic, l.capitaine_id,
           year(t.campagne_date_debut) BETWEEN 1990 AND 2050 AS dated
    FROM campagne_peche t LEFT JOIN pecheur_anonymise l ON l.carte_id = t.campagne_carte_id
), t AS (
    SELECT count(*) FILTER (WHERE lic IS NULL) AS trip_licence,
           count(*) FILTER (WHERE dated IS NOT TRUE) AS trip_start,
           count(*) FILTER (WHERE capitaine_id IS NULL) AS mart_no_captain,
           count(*) AS n FROM trip
), c AS (
    SELECT count(*) FILTER (WHERE capture_categorie_code IS NULL) AS catch_species,
           count(*) FILTER (WHERE capture_technique IS NULL AND capture_transformation IS NULL)
               AS catch_technique,
           count(*) AS n FROM capture_peche
)
SELECT 'trip_licence' AS check_name, CAST(trip_licence AS BIGINT) AS unknown, CAST(n AS BIGINT) AS total FROM t
UNION ALL SELECT 'trip_start', trip_start, n FROM t
UNION ALL SELECT 'catch_species', catch_species, n FROM c
UNION ALL SELECT 'catch_technique', catch_technique, n FROM c
UNION ALL SELECT 'mart_no_captain', mart_no_captain, n FROM t
UNION ALL SELECT 'mart_no_year', trip_start, n FROM t
