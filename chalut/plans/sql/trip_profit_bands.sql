-- Trips per declared-profit band, six left-closed bands.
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
    (1, 'Perte > 50 k', -1e300, -50000), (2, 'Perte ≤ 50 k', -50000, 0), (3, '0 à 50 k', 0, 50000),
    (4, '50 à 100 k', 50000, 100000), (5, '100 à 200 k', 100000, 200000), (6, 'Plus de 200 k', 200000, 1e300))
SELECT ordinal, band, CAST((SELECT count(*) FROM perf WHERE ben >= lo AND ben < hi) AS BIGINT) AS trips
FROM bands
ORDER BY ordinal
