-- Activity per municipality and year; a trip belongs where its captain lived on its first day.
WITH day AS (
    SELECT capitaine_id, carte_date_delivrance AS d, max(c) AS commune
    FROM (SELECT *, upper(regexp_replace(capitaine_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS c FROM pecheur_anonymise)
    WHERE capitaine_id IS NOT NULL AND carte_date_delivrance IS NOT NULL AND c NOT IN ('', 'NON RENSEIGNÉE') GROUP BY 1, 2
), move AS (
    SELECT * FROM (SELECT *, lag(commune) OVER (PARTITION BY capitaine_id ORDER BY d) AS old FROM day) WHERE commune IS DISTINCT FROM old
), trip AS (
    SELECT t.campagne_id, min(t.campagne_date_debut) FILTER (WHERE year(t.campagne_date_debut) BETWEEN 1990 AND 2050) AS d, min(l.cap) AS cap,
           sum(t.campagne_jours_mer) AS jours_mer, sum(t.campagne_recette) AS recette, sum(t.campagne_depense) AS depense, sum(t.campagne_benefice) AS benefice
    FROM campagne_peche t LEFT JOIN (SELECT carte_id, min(capitaine_id) AS cap FROM pecheur_anonymise GROUP BY 1) l ON l.carte_id = t.campagne_carte_id
    GROUP BY 1 HAVING d IS NOT NULL
), caught AS (
    SELECT capture_campagne_id AS id, sum(capture_poids_entier_total) AS w FROM capture_peche GROUP BY 1
), placed AS (
    SELECT trip.*, coalesce((SELECT arg_max(commune, move.d) FROM move WHERE capitaine_id = cap AND move.d <= trip.d),
                            (SELECT arg_min(commune, move.d) FROM move WHERE capitaine_id = cap), 'NON RENSEIGNÉE') AS commune FROM trip
)
SELECT commune, CAST(year(d) AS INTEGER) AS annee, count(DISTINCT cap) AS captains, count(*) AS trips, coalesce(sum(w), 0) AS weight, coalesce(sum(recette), 0) AS revenue
FROM placed LEFT JOIN caught ON id = campagne_id GROUP BY 1, 2
