-- Catches, weight and quantity per month of the trip start, dated catches only.
WITH trip AS (
    SELECT campagne_id,
           CASE WHEN year(campagne_date_debut) BETWEEN 1990 AND 2050 THEN campagne_date_debut END AS d0
    FROM campagne_peche
)
SELECT CAST(date_trunc('month', trip.d0) AS DATE) AS month,
       CAST(count(DISTINCT c.capture_id) AS BIGINT) AS catches,
       coalesce(sum(c.capture_poids_entier_total), 0.0) AS weight,
       coalesce(sum(c.capture_nombre), 0.0) AS quantity
FROM capture_peche c JOIN trip ON trip.campagne_id = c.capture_campagne_id
WHERE trip.d0 IS NOT NULL
GROUP BY 1
ORDER BY month
