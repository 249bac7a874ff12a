-- Trips at sea on 2026-06-30.
WITH perf AS (
    SELECT t.campagne_id, l.capitaine_id,
           CASE WHEN year(t.campagne_date_debut) BETWEEN 1990 AND 2050 THEN t.campagne_date_debut END AS d0,
           CASE WHEN year(t.campagne_date_fin) BETWEEN 1990 AND 2050 THEN t.campagne_date_fin END AS d1,
           CASE WHEN t.campagne_date_fin >= t.campagne_date_debut
                THEN t.campagne_date_fin - t.campagne_date_debut END AS duree,
           t.campagne_jours_mer AS jours_mer, t.campagne_jours_peche AS jours_peche,
           t.campagne_recette AS rec, t.campagne_depense AS dep, t.campagne_benefice AS ben
    FROM campagne_peche t LEFT JOIN pecheur_anonymise l ON l.carte_id = t.campagne_carte_id
)
SELECT campagne_id, capitaine_id, d0 AS date_debut, d1 AS date_fin, CAST(duree AS INTEGER) AS duree_jours,
       jours_mer, jours_peche
FROM perf WHERE d0 <= DATE '2026-06-30' AND d1 >= DATE '2026-06-30'
ORDER BY date_debut, campagne_id
