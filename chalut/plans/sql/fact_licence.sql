-- One row per licence with its issue date key, people, vessel and measures.
SELECT carte_id,
       CAST(CASE WHEN year(carte_date_delivrance) BETWEEN 1990 AND 2050
                 THEN CAST(strftime(carte_date_delivrance, '%Y%m%d') AS INTEGER) ELSE -1 END AS INTEGER)
           AS temps_delivrance_key,
       capitaine_id, patron_pecheur_id AS patron_id, carte_autorisation_navire_id AS navire_id,
       CASE WHEN trim(capitaine_commune, ' ') <> '' THEN trim(capitaine_commune, ' ') END AS commune,
       carte_benefice, carte_depense, carte_recette, carte_rendement, carte_carburant_qte,
       carte_tonnage_epe, CASE WHEN carte_maree >= 0 THEN carte_maree END AS carte_maree
FROM pecheur_anonymise
