-- Catches on the unknown technique whose pair is a real technique row (NULL matching NULL).
WITH real AS (
    SELECT DISTINCT substr(capture_technique, 1, 200) AS t, substr(capture_transformation, 1, 200) AS p
    FROM capture_peche WHERE capture_technique IS NOT NULL OR capture_transformation IS NOT NULL
), unknown AS (
    SELECT substr(capture_technique, 1, 200) AS t, substr(capture_transformation, 1, 200) AS p
    FROM capture_peche WHERE capture_technique IS NULL AND capture_transformation IS NULL
)
SELECT CAST(count(*) AS BIGINT) AS missed FROM unknown
WHERE EXISTS (SELECT 1 FROM real WHERE real.t IS NOT DISTINCT FROM unknown.t
                                   AND real.p IS NOT DISTINCT FROM unknown.p)
