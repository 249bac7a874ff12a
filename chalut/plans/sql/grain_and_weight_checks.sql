-- Person ids occurring twice in the person dimension; catches whose zone factors miss 1.
WITH persons AS (
    SELECT DISTINCT pid FROM (
        SELECT capitaine_id AS pid FROM pecheur_anonymise
        UNION ALL SELECT patron_pecheur_id FROM pecheur_anonymise) WHERE pid IS NOT NULL
), pairs AS (
    SELECT DISTINCT capture_id, z.zone_peche_id AS zid
    FROM (SELECT capture_id, unnest(capture_zone_details) AS z FROM capture_peche)
    WHERE z.zone_peche_id IS NOT NULL
), w AS (
    SELECT capture_id, sum(f) AS s FROM (
        SELECT capture_id, 1.0 / count(*) OVER (PARTITION BY capture_id) AS f FROM pairs) GROUP BY 1
)
SELECT 'person_grain' AS check_name,
       CAST((SELECT count(*) FROM (SELECT pid FROM persons GROUP BY pid HAVING count(*) > 1)) AS BIGINT)
           AS violations
UNION ALL SELECT 'zone_weights', CAST((SELECT count(*) FROM w WHERE abs(s - 1) > 1e-6) AS BIGINT)
