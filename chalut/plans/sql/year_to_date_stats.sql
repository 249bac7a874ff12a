-- Trip activity and money from 2026-01-01 to 2026-06-30.
WITH perf AS (
    SELECT t.campagne_id, l.capitaine_id,
           CASE WHEN year(t.campagne_date_debut) BETWEEN 1990 AND 2050 THEN t.campagne_date_debut END AS d0,
           CASE WHEN year(t.campagne_date_fin) BETWEEN 1990 AND 2050 THEN t.campagne_date_fin END AS d1,
           CASE WHEN t.campagne_date_fin >= t.campagne_date_debut
                THEN t.campagne_date_fin - t.campagne_date_debut END AS duree,
           t.campagne_jours_mer AS jours_mer, t.campagne_jours_peche AS jours_peche,
           t.campagne_recette AS rec, t.campagne_depense AS dep, t.campagne_benefice AS ben
    FROM campagne_peche t LEFT JOIN pecheur_anonymise l ON l.carte_id = t.campagne_carte_id
), p AS (SELECT * FROM perf WHERE d0 BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'),
cap AS (SELECT capitaine_id, sum(ben) AS s FROM p GROUP BY 1 HAVING sum(ben) IS NOT NULL),
t AS (SELECT count(DISTINCT campagne_id) AS trips, sum(jours_mer) AS sea, coalesce(sum(jours_peche), 0.0) AS fish,
             sum(rec) AS rec, sum(dep) AS dep, sum(ben) AS ben FROM p),
c AS (SELECT CAST(median(s) AS DOUBLE) AS med,
             CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE s < 0) / count(*) END AS losing FROM cap)
SELECT CAST(trips AS BIGINT) AS trips, sea AS sea_days,
       CASE WHEN sea <> 0 THEN 100.0 * fish / sea END AS fishing_pct,
       rec AS revenue, dep AS cost, ben AS profit, med AS median_captain_profit, losing AS losing_captains_pct
FROM t, c
