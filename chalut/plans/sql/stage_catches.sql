-- Catch lines with their scalar columns as read.
SELECT capture_id, capture_campagne_id, capture_categorie_code, capture_categorie_nom,
       capture_categorie_poids_prix_moyen, capture_produit, capture_technique, capture_transformation, row_hash,
       capture_nombre, capture_poids_entier_total, capture_poids_transf_total, capture_valeurxpf,
       capture_categorie_capt_unit_effort_moyen, capture_categorie_seuil_fiabilite70,
       capture_categorie_seuil_fiabilite95, capture_categorie_nb_moy_camp_declaree
FROM capture_peche
