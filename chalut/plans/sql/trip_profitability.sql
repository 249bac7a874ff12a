-- Mean revenue, cost and profit, median profit, loss share and identity gaps over all trips.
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
SELECT avg(rec) AS mean_revenue, avg(dep) AS mean_cost, avg(ben) AS mean_profit,
       CAST(median(ben) AS DOUBLE) AS median_profit,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE ben < 0) / count(*) END AS loss_pct,
       CAST(count(*) FILTER (WHERE abs(ben - (rec - dep)) > 1) AS BIGINT) AS gaps
FROM perf
