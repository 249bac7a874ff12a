-- Distinct (technique, processing) pairs with a known side, plus the unknown pair.
SELECT DISTINCT substr(capture_technique, 1, 200) AS technique,
       substr(capture_transformation, 1, 200) AS transformation, false AS unknown
FROM capture_peche
WHERE capture_technique IS NOT NULL OR capture_transformation IS NOT NULL
UNION ALL SELECT 'Inconnue', 'Inconnue', true
