-- Licences whose revenue differs from the sum of their trips' revenue by more than 1.
WITH trips AS (
    SELECT campagne_carte_id AS carte_id, sum(coalesce(campagne_recette, 0.0)) AS trips_revenue
    FROM campagne_peche WHERE campagne_carte_id IS NOT NULL GROUP BY 1
)
SELECT l.carte_id, coalesce(l.carte_recette, 0.0) AS licence_revenue, t.trips_revenue
FROM pecheur_anonymise l JOIN trips t ON t.carte_id = l.carte_id
WHERE abs(coalesce(l.carte_recette, 0.0) - t.trips_revenue) > 1
