-- Yearly statement of each captain; expenses are the thirteen amounts of a trip's expense object.
WITH trip AS (
    SELECT t.campagne_id, min(t.campagne_date_debut) FILTER (WHERE year(t.campagne_date_debut) BETWEEN 1990 AND 2050) AS d, min(l.cap) AS cap,
           sum(t.campagne_jours_mer) AS jours_mer, sum(t.campagne_recette) AS recette, sum(t.campagne_depense) AS depense, sum(t.campagne_benefice) AS benefice
    FROM campagne_peche t LEFT JOIN (SELECT carte_id, min(capitaine_id) AS cap FROM pecheur_anonymise GROUP BY 1) l ON l.carte_id = t.campagne_carte_id
    GROUP BY 1 HAVING d IS NOT NULL
), mine AS (SELECT *, year(d) AS y FROM trip WHERE cap IS NOT NULL), species AS (
    SELECT cap, y, capture_categorie_code AS code, sum(coalesce(capture_poids_entier_total, 0)) AS w
    FROM mine JOIN capture_peche ON capture_campagne_id = campagne_id GROUP BY 1, 2, 3
), caught AS (
    SELECT cap, y, sum(w) AS weight, arg_min(code, (-w, code)) FILTER (WHERE w > 0 AND code IS NOT NULL) AS main_species FROM species GROUP BY 1, 2
), amount AS (
    UNPIVOT (SELECT campagne_id AS trip_id, unnest(campagne_frais_details[1]) FROM campagne_peche) ON COLUMNS(* EXCLUDE trip_id) INTO NAME kind VALUE montant
), paid AS (
    SELECT cap, y, arg_min(kind, (-total, kind)) FILTER (WHERE total > 0) AS main_expense
    FROM (SELECT cap, y, kind, sum(montant) AS total FROM mine JOIN amount ON trip_id = campagne_id GROUP BY 1, 2, 3) GROUP BY 1, 2
), money AS (
    SELECT cap, y, count(*) AS trips, sum(jours_mer) AS jours_mer, sum(recette) AS recette, sum(depense) AS depense, sum(benefice) AS benefice FROM mine GROUP BY 1, 2
)
SELECT cap AS capitaine_id, CAST(y AS INTEGER) AS annee, trips, jours_mer, recette, depense, benefice, coalesce(weight, 0) AS weight, main_species, main_expense
FROM money LEFT JOIN caught USING (cap, y) LEFT JOIN paid USING (cap, y)
