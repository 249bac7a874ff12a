-- One row per catch line inheriting licence, vessel and start date key from its trip.
WITH trip AS (
    SELECT t.campagne_id, t.campagne_carte_id AS carte_id, l.carte_autorisation_navire_id AS navire_id,
           CASE WHEN year(t.campagne_date_debut) BETWEEN 1990 AND 2050
                THEN CAST(strftime(t.campagne_date_debut, '%Y%m%d') AS INTEGER) ELSE -1 END AS temps_key
    FROM campagne_peche t LEFT JOIN pecheur_anonymise l ON l.carte_id = t.campagne_carte_id
), c AS (
    SELECT *, substr(capture_technique, 1, 200) AS tech, substr(capture_transformation, 1, 200) AS tr
    FROM capture_peche
)
SELECT c.capture_id, c.capture_campagne_id AS campagne_id, trip.carte_id, trip.navire_id,
       CAST(coalesce(trip.temps_key, -1) AS INTEGER) AS temps_key,
       c.capture_categorie_code AS species_code,
       CASE WHEN c.capture_categorie_code IS NOT NULL THEN substr(c.capture_produit, 1, 400) END
           AS species_product,
       CASE WHEN tech IS NOT NULL OR tr IS NOT NULL THEN tech END AS technique,
       CASE WHEN tech IS NOT NULL OR tr IS NOT NULL THEN tr END AS transformation,
       (tech IS NULL AND tr IS NULL) AS unknown_technique,
       c.capture_nombre, c.capture_poids_entier_total, c.capture_poids_transf_total, c.capture_valeurxpf
FROM c LEFT JOIN trip ON trip.campagne_id = c.capture_campagne_id
