-- Per year: captains, median and mean captain profit, percentage of captains losing money.
WITH perf AS (
    SELECT t.campagne_id, l.capitaine_id,
           CASE WHEN year(t.campagne_date_debut) BETWEEN 1990 AND 2050 THEN t.campagne_date_debut END AS d0,
           CASE WHEN year(t.campagne_date_fin) BETWEEN 1990 AND 2050 THEN t.campagne_date_fin END AS d1,
           CASE WHEN t.campagne_date_fin >= t.campagne_date_debut
                THEN t.campagne_date_fin - t.campagne_date_debut END AS duree,
           t.campagne_jours_mer AS jours_mer, t.campagne_jours_peche AS jours_peche,
           t.campagne_recette AS rec, t.campagne_depense AS dep, t.campagne_benefice AS ben
    FROM campagne_peche t LEFT JOIN pecheur_anonymise l ON l.carte_id = t.campagne_carte_id
), g AS (
    SELECT year(d0) AS annee, capitaine_id, sum(ben) AS profit FROM perf WHERE d0 IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(annee AS INTEGER) AS annee, CAST(count(DISTINCT capitaine_id) AS BIGINT) AS captains,
       CAST(median(profit) AS DOUBLE) AS median_profit, CAST(avg(profit) AS DOUBLE) AS mean_profit,
       100.0 * count(*) FILTER (WHERE profit < 0) / count(*) AS loss_pct
FROM g GROUP BY 1
ORDER BY annee
