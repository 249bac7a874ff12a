-- Distinct (licence, fishery code) pairs.
SELECT DISTINCT carte_id, f.code
FROM (SELECT carte_id, unnest(carte_pecherie_specifique_details) AS f FROM pecheur_anonymise)
