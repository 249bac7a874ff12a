-- Trips with their scalar columns as read.
SELECT campagne_id, campagne_carte_id, campagne_commentaire, campagne_instance_label, row_hash,
       campagne_date_debut, campagne_date_fin, campagne_benefice, campagne_depense, campagne_recette,
       campagne_rendement, campagne_carburant_qte, campagne_charges_sociales, campagne_jours_mer,
       campagne_jours_peche, campagne_nbre_equipage, campagne_salaire_matelots, campagne_salaire_patron,
       campagne_tonnage_epe, campagne_nbr_femme_abord
FROM campagne_peche
