-- Catch lines without a usable trip start date.
WITH trip AS (
    SELECT campagne_id,
           CASE WHEN year(campagne_date_debut) BETWEEN 1990 AND 2050 THEN campagne_date_debut END AS d0
    FROM campagne_peche
)
SELECT CAST(count(*) AS BIGINT) AS undated
FROM capture_peche c LEFT JOIN trip ON trip.campagne_id = c.capture_campagne_id
WHERE trip.d0 IS NULL
