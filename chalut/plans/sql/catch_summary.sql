-- Headline catch figures: totals, price, mean weight, species count, leading species and zone.
WITH species AS (
    SELECT capture_categorie_code AS code, substr(capture_produit, 1, 400) AS produit,
           max(capture_categorie_nom) AS nom
    FROM capture_peche WHERE capture_categorie_code IS NOT NULL GROUP BY 1, 2
), labelled AS (
    SELECT c.capture_id, c.capture_poids_entier_total AS w,
           coalesce(CASE WHEN c.capture_categorie_code IS NULL THEN 'Inconnue' ELSE s.nom END, 'Inconnue') AS label
    FROM capture_peche c LEFT JOIN species s
      ON s.code = c.capture_categorie_code AND s.produit IS NOT DISTINCT FROM substr(c.capture_produit, 1, 400)
), g AS (SELECT label, coalesce(sum(w), 0.0) AS weight FROM labelled GROUP BY 1),
tot AS (SELECT sum(weight) AS t FROM g),
sp AS (SELECT label, weight, CASE WHEN t <> 0 THEN 100.0 * weight / t END AS pct
       FROM g, tot WHERE label <> 'Inconnue'),
top_sp AS (SELECT label, pct FROM sp ORDER BY weight DESC, label LIMIT 1),
z AS (SELECT capture_id, z.zone_peche_id AS zid, z.label
      FROM (SELECT capture_id, unnest(capture_zone_details) AS z FROM capture_peche)),
pairs AS (SELECT DISTINCT capture_id, zid FROM z WHERE zid IS NOT NULL),
bridge AS (SELECT capture_id, zid, 1.0 / count(*) OVER (PARTITION BY capture_id) AS f FROM pairs),
zl AS (SELECT zid, max(label) AS label FROM z WHERE zid IS NOT NULL GROUP BY 1),
zg AS (SELECT coalesce(zl.label, 'Zone inconnue') AS label,
              sum(b.f * coalesce(c.capture_poids_entier_total, 0.0)) AS weight
       FROM bridge b LEFT JOIN capture_peche c ON c.capture_id = b.capture_id
       LEFT JOIN zl ON zl.zid = b.zid GROUP BY 1),
top_z AS (SELECT label FROM zg ORDER BY weight DESC, label LIMIT 1),
totals AS (SELECT count(DISTINCT capture_id) AS catches, coalesce(sum(capture_poids_entier_total), 0.0) AS weight,
                  coalesce(sum(capture_valeurxpf), 0.0) AS value, avg(capture_poids_entier_total) AS mean_weight
           FROM capture_peche)
SELECT CAST(catches AS BIGINT) AS catches, weight, value,
       CASE WHEN weight <> 0 THEN value / weight END AS price, mean_weight,
       CAST((SELECT count(*) FROM sp) AS BIGINT) AS species,
       coalesce((SELECT label FROM top_sp), '–') AS top_species, (SELECT pct FROM top_sp) AS top_species_pct,
       coalesce((SELECT label FROM top_z), '–') AS top_zone, CAST((SELECT count(*) FROM zg) AS BIGINT) AS zones
FROM totals
