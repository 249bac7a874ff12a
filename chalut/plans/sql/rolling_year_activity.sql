-- Trips, catch weight and money over the twelve months up to each month.
WITH trip AS (
    SELECT *, CAST(date_trunc('month', campagne_date_debut) AS DATE) AS m
    FROM campagne_peche WHERE year(campagne_date_debut) BETWEEN 1990 AND 2050
), months AS (
    SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS month FROM trip
), first AS (SELECT campagne_id, min(m) AS m FROM trip GROUP BY 1
), caught AS (
    SELECT m, sum(capture_poids_entier_total) AS w
    FROM capture_peche JOIN first ON campagne_id = capture_campagne_id GROUP BY 1
), money AS (
    SELECT month, count(DISTINCT campagne_id) AS trips, coalesce(sum(campagne_recette), 0.0) AS revenue,
           coalesce(sum(campagne_depense), 0.0) AS cost, coalesce(sum(campagne_benefice), 0.0) AS profit
    FROM months LEFT JOIN trip ON m BETWEEN month - INTERVAL 11 MONTH AND month GROUP BY 1
)
SELECT month, trips,
       coalesce((SELECT sum(w) FROM caught WHERE m BETWEEN month - INTERVAL 11 MONTH AND month), 0.0) AS weight,
       revenue, cost, profit
FROM money
