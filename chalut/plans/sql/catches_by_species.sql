-- Weight, catches, value and weight share per species name, heaviest first.
WITH species AS (
    SELECT capture_categorie_code AS code, substr(capture_produit, 1, 400) AS produit,
           max(capture_categorie_nom) AS nom
    FROM capture_peche WHERE capture_categorie_code IS NOT NULL GROUP BY 1, 2
), labelled AS (
    SELECT c.capture_id, c.capture_poids_entier_total AS w, c.capture_valeurxpf AS v,
           coalesce(CASE WHEN c.capture_categorie_code IS NULL THEN 'Inconnue' ELSE s.nom END, 'Inconnue')
               AS label
    FROM capture_peche c LEFT JOIN species s
      ON s.code = c.capture_categorie_code AND s.produit IS NOT DISTINCT FROM substr(c.capture_produit, 1, 400)
), g AS (
    SELECT label, coalesce(sum(w), 0.0) AS weight, count(DISTINCT capture_id) AS catches,
           coalesce(sum(v), 0.0) AS value
    FROM labelled GROUP BY 1
)
SELECT label, weight, CAST(catches AS BIGINT) AS catches, value,
       CASE WHEN sum(weight) OVER () <> 0 THEN 100.0 * weight / sum(weight) OVER () END AS weight_pct
FROM g
ORDER BY weight DESC, label
