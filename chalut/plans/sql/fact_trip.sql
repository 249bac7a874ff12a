-- One row per trip with its licence, inherited vessel, date keys, duration and measures.
SELECT t.campagne_id, t.campagne_carte_id AS carte_id, l.carte_autorisation_navire_id AS navire_id,
       CAST(CASE WHEN year(t.campagne_date_debut) BETWEEN 1990 AND 2050
                 THEN CAST(strftime(t.campagne_date_debut, '%Y%m%d') AS INTEGER) ELSE -1 END AS INTEGER)
           AS temps_debut_key,
       CAST(CASE WHEN year(t.campagne_date_fin) BETWEEN 1990 AND 2050
                 THEN CAST(strftime(t.campagne_date_fin, '%Y%m%d') AS INTEGER) ELSE -1 END AS INTEGER)
           AS temps_fin_key,
       CAST(CASE WHEN t.campagne_date_fin >= t.campagne_date_debut
                 THEN t.campagne_date_fin - t.campagne_date_debut END AS INTEGER) AS duree_jours,
       t.campagne_recette, t.campagne_depense, t.campagne_benefice, t.campagne_rendement,
       t.campagne_carburant_qte, t.campagne_charges_sociales, t.campagne_jours_mer,
       t.campagne_jours_peche, t.campagne_nbre_equipage, t.campagne_salaire_matelots,
       t.campagne_salaire_patron, t.campagne_tonnage_epe, t.campagne_nbr_femme_abord
FROM campagne_peche t LEFT JOIN pecheur_anonymise l ON l.carte_id = t.campagne_carte_id
