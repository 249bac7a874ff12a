-- Weight, catches, value and weight share per product.
WITH g AS (
    SELECT CASE WHEN capture_categorie_code IS NULL THEN 'Inconnu'
                ELSE coalesce(substr(capture_produit, 1, 400), 'Inconnue') END AS label,
           coalesce(sum(capture_poids_entier_total), 0.0) AS weight, count(DISTINCT capture_id) AS catches,
           coalesce(sum(capture_valeurxpf), 0.0) AS value
    FROM capture_peche GROUP BY 1
)
SELECT label, weight, CAST(catches AS BIGINT) AS catches, value,
       CASE WHEN sum(weight) OVER () <> 0 THEN 100.0 * weight / sum(weight) OVER () END AS weight_pct
FROM g
ORDER BY weight DESC, label
