-- The 10 species names with the largest catch weight over catches that have a trip.
WITH species AS (
    SELECT capture_categorie_code AS code, substr(capture_produit, 1, 400) AS produit,
           max(capture_categorie_nom) AS nom
    FROM capture_peche WHERE capture_categorie_code IS NOT NULL GROUP BY 1, 2
), c AS (
    SELECT c.capture_id, c.capture_campagne_id, c.capture_poids_entier_total AS w,
           CASE WHEN c.capture_categorie_code IS NULL THEN 'Inconnue' ELSE coalesce(s.nom, 'Non renseigné') END
               AS nom
    FROM capture_peche c LEFT JOIN species s
      ON s.code = c.capture_categorie_code AND s.produit IS NOT DISTINCT FROM substr(c.capture_produit, 1, 400)
    WHERE c.capture_campagne_id IS NOT NULL
), per_trip AS (
    SELECT capture_campagne_id, nom, count(DISTINCT capture_id) AS n, coalesce(sum(w), 0.0) AS w
    FROM c GROUP BY 1, 2
), g AS (SELECT nom, sum(n) AS catches, sum(w) AS weight FROM per_trip GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY weight DESC, nom) AS INTEGER) AS rank, nom AS categorie_nom,
       CAST(catches AS BIGINT) AS catches, weight
FROM g ORDER BY weight DESC, nom LIMIT 10
