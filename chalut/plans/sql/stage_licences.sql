-- Licences with their scalar columns as read.
SELECT carte_id, carte_type, carte_annee, carte_autorisation_annee, carte_autorisation_commune,
       carte_autorisation_navire_id, carte_autorisation_province, carte_autorisation_statut, capitaine_id,
       capitaine_commune, capitaine_sexe, patron_pecheur_id, patron_pecheur_commune, patron_pecheur_sexe,
       row_hash, carte_date_delivrance, carte_autorisation_date_delivrance, capitaine_date_naissance,
       patron_pecheur_date_naissance, carte_benefice, carte_depense, carte_recette, carte_rendement,
       carte_carburant_qte, carte_tonnage_epe, carte_maree, carte_renouvellement
FROM pecheur_anonymise
