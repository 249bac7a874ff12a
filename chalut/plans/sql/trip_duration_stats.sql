-- Mean and median trip duration, missing and reversed dates, all trips.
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
SELECT CAST(avg(duree) AS DOUBLE) AS mean_days, CAST(median(duree) AS DOUBLE) AS median_days,
       CAST(count(*) FILTER (WHERE d0 IS NULL OR d1 IS NULL) AS BIGINT) AS missing_date,
       CAST(count(*) FILTER (WHERE d0 IS NOT NULL AND d1 IS NOT NULL AND d1 < d0) AS BIGINT) AS reversed,
       CAST(count(*) AS BIGINT) AS total
FROM perf
