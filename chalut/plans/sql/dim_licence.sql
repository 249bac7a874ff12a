-- One row per licence with its canonical type, plus the unknown member.
SELECT carte_id,
       CASE WHEN carte_type LIKE 'C%ti%re' OR carte_type LIKE 'C%tiere' THEN 'Côtière'
            WHEN carte_type LIKE 'Ha%ri%re' OR carte_type LIKE 'Haut%' THEN 'Hauturière'
            ELSE carte_type END AS carte_type,
       carte_type AS carte_type_source, carte_annee, carte_renouvellement,
       carte_autorisation_statut, carte_autorisation_annee,
       CASE WHEN trim(carte_autorisation_commune, ' ') <> '' THEN trim(carte_autorisation_commune, ' ') END
           AS commune,
       carte_autorisation_province
FROM pecheur_anonymise
UNION ALL SELECT NULL, 'Inconnu', NULL, NULL, NULL, NULL, NULL, NULL, NULL
