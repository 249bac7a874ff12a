-- One row per specific-fishery code with attributes consolidated by maximum, plus unknown.
SELECT f.code, max(trim(f.nom, ' ')) AS nom, max(f.zone) AS zone, max(f.taille) AS taille_mini,
       max(f.periode) AS periode, max(f.quantite) AS quota
FROM (SELECT carte_id, unnest(carte_pecherie_specifique_details) AS f FROM pecheur_anonymise)
GROUP BY 1
UNION ALL SELECT NULL, 'Inconnue', NULL, NULL, NULL, NULL
