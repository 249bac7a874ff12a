-- Trips per duration band, dense.
WITH perf AS (
    SELECT t.campagne_id, l.capitaine_id,
           CASE WHEN year(t.campagne_date_debut) BETWEEN 1990 AND 2050 THEN t.campagne_date_debut END AS d0,
           CASE WHEN year(t.campagne_date_fin) BETWEEN 1990 AND 2050 THEN t.campagne_date_fin END AS d1,
           CASE WHEN t.campagne_date_fin >= t.campagne_date_debut
                THEN t.campagne_date_fin - t.campagne_date_debut END AS duree,
           t.campagne_jours_mer AS jours_mer, t.campagne_jours_peche AS jours_peche,
           t.campagne_recette AS rec, t.campagne_depense AS dep, t.campagne_benefice AS ben
    FROM campagne_peche t LEFT JOIN pecheur_anonymise l ON l.carte_id = t.campagne_carte_id
), bands(ordinal, band, lo, hi) AS (VALUES
    (1, 'Même jour', 0, 0), (2, '1 jour', 1, 1), (3, '2 jours', 2, 2), (4, '3 jours', 3, 3),
    (5, '4 à 6 jours', 4, 6), (6, '7 jours et plus', 7, 1000000000))
SELECT ordinal, band, CAST((SELECT count(*) FROM perf WHERE duree BETWEEN lo AND hi) AS BIGINT) AS trips
FROM bands
ORDER BY ordinal
