-- Catch weight per fishing day for each species category and start year of the trip.
WITH trip AS (
    SELECT campagne_id, year(campagne_date_debut) AS annee, campagne_jours_peche AS days
    FROM campagne_peche WHERE year(campagne_date_debut) BETWEEN 1990 AND 2050 AND campagne_jours_peche > 0
    QUALIFY row_number() OVER (PARTITION BY campagne_id ORDER BY campagne_date_debut, campagne_jours_peche DESC) = 1
), part AS (
    SELECT capture_campagne_id AS campagne_id, capture_categorie_code AS code,
           coalesce(sum(capture_poids_entier_total), 0.0) AS weight
    FROM capture_peche WHERE capture_categorie_code IS NOT NULL GROUP BY 1, 2
)
SELECT code AS categorie_code, CAST(annee AS INTEGER) AS annee, CAST(count(*) AS BIGINT) AS trips,
       sum(days) AS fishing_days, sum(weight) AS weight, sum(weight) / sum(days) AS weight_per_day
FROM part JOIN trip USING (campagne_id) GROUP BY 1, 2
