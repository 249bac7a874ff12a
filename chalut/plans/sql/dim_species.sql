-- One row per (category code, product cut to 400 characters), plus the unknown member.
SELECT capture_categorie_code AS categorie_code, substr(capture_produit, 1, 400) AS produit,
       max(capture_categorie_nom) AS categorie_nom,
       max(capture_categorie_seuil_fiabilite70) AS seuil_fiab70,
       max(capture_categorie_seuil_fiabilite95) AS seuil_fiab95
FROM capture_peche WHERE capture_categorie_code IS NOT NULL
GROUP BY 1, 2
UNION ALL SELECT NULL, 'Inconnu', 'Inconnue', NULL, NULL
