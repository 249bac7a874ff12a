-- Every blocking staging violation: repeated and NULL keys, over-long texts, references
-- without a parent, with a positive count.
SELECT table_name, rule, column_name, CAST(violations AS BIGINT) AS violations FROM (
SELECT 'navire_peche_anonymise' AS table_name, 'duplicate_key' AS rule, 'navire_id' AS column_name, count(*) AS violations FROM (SELECT navire_id FROM navire_peche_anonymise WHERE navire_id IS NOT NULL GROUP BY navire_id HAVING count(*) > 1)
UNION ALL SELECT 'navire_peche_anonymise', 'null_key', 'navire_id', count(*) FILTER (WHERE navire_id IS NULL) FROM navire_peche_anonymise
UNION ALL SELECT 'navire_peche_anonymise', 'too_long', 'navire_id', count(*) FILTER (WHERE length(navire_id) > 255) FROM navire_peche_anonymise
UNION ALL SELECT 'navire_peche_anonymise', 'too_long', 'categorie_navigation', count(*) FILTER (WHERE length(categorie_navigation) > 4000) FROM navire_peche_anonymise
UNION ALL SELECT 'navire_peche_anonymise', 'too_long', 'constructeur', count(*) FILTER (WHERE length(constructeur) > 4000) FROM navire_peche_anonymise
UNION ALL SELECT 'navire_peche_anonymise', 'too_long', 'materiau', count(*) FILTER (WHERE length(materiau) > 4000) FROM navire_peche_anonymise
UNION ALL SELECT 'navire_peche_anonymise', 'too_long', 'navire_annee_construction', count(*) FILTER (WHERE length(navire_annee_construction) > 255) FROM navire_peche_anonymise
UNION ALL SELECT 'navire_peche_anonymise', 'too_long', 'navire_origine', count(*) FILTER (WHERE length(navire_origine) > 255) FROM navire_peche_anonymise
UNION ALL SELECT 'pecheur_anonymise' AS table_name, 'duplicate_key' AS rule, 'carte_id' AS column_name, count(*) AS violations FROM (SELECT carte_id FROM pecheur_anonymise WHERE carte_id IS NOT NULL GROUP BY carte_id HAVING count(*) > 1)
UNION ALL SELECT 'pecheur_anonymise', 'null_key', 'carte_id', count(*) FILTER (WHERE carte_id IS NULL) FROM pecheur_anonymise
UNION ALL SELECT 'pecheur_anonymise', 'too_long', 'carte_id', count(*) FILTER (WHERE length(carte_id) > 255) FROM pecheur_anonymise
UNION ALL SELECT 'pecheur_anonymise', 'too_long', 'carte_type', count(*) FILTER (WHERE length(carte_type) > 255) FROM pecheur_anonymise
UNION ALL SELECT 'pecheur_anonymise', 'too_long', 'carte_annee', count(*) FILTER (WHERE length(carte_annee) > 255) FROM pecheur_anonymise
UNION ALL SELECT 'pecheur_anonymise', 'too_long', 'carte_autorisation_annee', count(*) FILTER (WHERE length(carte_autorisation_annee) > 255) FROM pecheur_anonymise
UNION ALL SELECT 'pecheur_anonymise', 'too_long', 'carte_autorisation_commune', count(*) FILTER (WHERE length(carte_autorisation_commune) > 4000) FROM pecheur_anonymise
UNION ALL SELECT 'pecheur_anonymise', 'too_long', 'carte_autorisation_navire_id', count(*) FILTER (WHERE length(carte_autorisation_navire_id) > 255) FROM pecheur_anonymise
UNION ALL SELECT 'pecheur_anonymise', 'too_long', 'carte_autorisation_province', count(*) FILTER (WHERE length(carte_autorisation_province) > 4000) FROM pecheur_anonymise
UNION ALL SELECT 'pecheur_anonymise', 'too_long', 'carte_autorisation_statut', count(*) FILTER (WHERE length(carte_autorisation_statut) > 255) FROM pecheur_anonymise
UNION ALL SELECT 'pecheur_anonymise', 'too_long', 'capitaine_id', count(*) FILTER (WHERE length(capitaine_id) > 255) FROM pecheur_anonymise
UNION ALL SELECT 'pecheur_anonymise', 'too_long', 'capitaine_commune', count(*) FILTER (WHERE length(capitaine_commune) > 4000) FROM pecheur_anonymise
UNION ALL SELECT 'pecheur_anonymise', 'too_long', 'capitaine_sexe', count(*) FILTER (WHERE length(capitaine_sexe) > 255) FROM pecheur_anonymise
UNION ALL SELECT 'pecheur_anonymise', 'too_long', 'patron_pecheur_id', count(*) FILTER (WHERE length(patron_pecheur_id) > 255) FROM pecheur_anonymise
UNION ALL SELECT 'pecheur_anonymise', 'too_long', 'patron_pecheur_commune', count(*) FILTER (WHERE length(patron_pecheur_commune) > 4000) FROM pecheur_anonymise
UNION ALL SELECT 'pecheur_anonymise', 'too_long', 'patron_pecheur_sexe', count(*) FILTER (WHERE length(patron_pecheur_sexe) > 255) FROM pecheur_anonymise
UNION ALL SELECT 'pecheur_anonymise', 'orphan', 'carte_autorisation_navire_id', count(*) FROM pecheur_anonymise c WHERE c.carte_autorisation_navire_id IS NOT NULL AND c.carte_autorisation_navire_id NOT IN (SELECT navire_id FROM navire_peche_anonymise WHERE navire_id IS NOT NULL)
UNION ALL SELECT 'campagne_peche' AS table_name, 'duplicate_key' AS rule, 'campagne_id' AS column_name, count(*) AS violations FROM (SELECT campagne_id FROM campagne_peche WHERE campagne_id IS NOT NULL GROUP BY campagne_id HAVING count(*) > 1)
UNION ALL SELECT 'campagne_peche', 'null_key', 'campagne_id', count(*) FILTER (WHERE campagne_id IS NULL) FROM campagne_peche
UNION ALL SELECT 'campagne_peche', 'too_long', 'campagne_id', count(*) FILTER (WHERE length(campagne_id) > 255) FROM campagne_peche
UNION ALL SELECT 'campagne_peche', 'too_long', 'campagne_carte_id', count(*) FILTER (WHERE length(campagne_carte_id) > 255) FROM campagne_peche
UNION ALL SELECT 'campagne_peche', 'too_long', 'campagne_commentaire', count(*) FILTER (WHERE length(campagne_commentaire) > 255) FROM campagne_peche
UNION ALL SELECT 'campagne_peche', 'too_long', 'campagne_instance_label', count(*) FILTER (WHERE length(campagne_instance_label) > 255) FROM campagne_peche
UNION ALL SELECT 'campagne_peche', 'orphan', 'campagne_carte_id', count(*) FROM campagne_peche c WHERE c.campagne_carte_id IS NOT NULL AND c.campagne_carte_id NOT IN (SELECT carte_id FROM pecheur_anonymise WHERE carte_id IS NOT NULL)
UNION ALL SELECT 'capture_peche' AS table_name, 'duplicate_key' AS rule, 'capture_id' AS column_name, count(*) AS violations FROM (SELECT capture_id FROM capture_peche WHERE capture_id IS NOT NULL GROUP BY capture_id HAVING count(*) > 1)
UNION ALL SELECT 'capture_peche', 'null_key', 'capture_id', count(*) FILTER (WHERE capture_id IS NULL) FROM capture_peche
UNION ALL SELECT 'capture_peche', 'too_long', 'capture_id', count(*) FILTER (WHERE length(capture_id) > 255) FROM capture_peche
UNION ALL SELECT 'capture_peche', 'too_long', 'capture_campagne_id', count(*) FILTER (WHERE length(capture_campagne_id) > 255) FROM capture_peche
UNION ALL SELECT 'capture_peche', 'too_long', 'capture_categorie_code', count(*) FILTER (WHERE length(capture_categorie_code) > 255) FROM capture_peche
UNION ALL SELECT 'capture_peche', 'too_long', 'capture_categorie_nom', count(*) FILTER (WHERE length(capture_categorie_nom) > 255) FROM capture_peche
UNION ALL SELECT 'capture_peche', 'too_long', 'capture_categorie_poids_prix_moyen', count(*) FILTER (WHERE length(capture_categorie_poids_prix_moyen) > 255) FROM capture_peche
UNION ALL SELECT 'capture_peche', 'too_long', 'capture_produit', count(*) FILTER (WHERE length(capture_produit) > 4000) FROM capture_peche
UNION ALL SELECT 'capture_peche', 'too_long', 'capture_technique', count(*) FILTER (WHERE length(capture_technique) > 4000) FROM capture_peche
UNION ALL SELECT 'capture_peche', 'too_long', 'capture_transformation', count(*) FILTER (WHERE length(capture_transformation) > 4000) FROM capture_peche
UNION ALL SELECT 'capture_peche', 'orphan', 'capture_campagne_id', count(*) FROM capture_peche c WHERE c.capture_campagne_id IS NOT NULL AND c.capture_campagne_id NOT IN (SELECT campagne_id FROM campagne_peche WHERE campagne_id IS NOT NULL)
UNION ALL SELECT 'carroyage_peche' AS table_name, 'duplicate_key' AS rule, 'carroyage_id' AS column_name, count(*) AS violations FROM (SELECT carroyage_id FROM carroyage_peche WHERE carroyage_id IS NOT NULL GROUP BY carroyage_id HAVING count(*) > 1)
UNION ALL SELECT 'carroyage_peche', 'null_key', 'carroyage_id', count(*) FILTER (WHERE carroyage_id IS NULL) FROM carroyage_peche
UNION ALL SELECT 'carroyage_peche', 'too_long', 'carroyage_commune', count(*) FILTER (WHERE length(carroyage_commune) > 50) FROM carroyage_peche
UNION ALL SELECT 'carroyage_peche', 'too_long', 'carroyage_eth', count(*) FILTER (WHERE length(carroyage_eth) > 50) FROM carroyage_peche
UNION ALL SELECT 'carroyage_peche', 'too_long', 'carroyage_zone_peche', count(*) FILTER (WHERE length(carroyage_zone_peche) > 50) FROM carroyage_peche
UNION ALL SELECT 'carroyage_peche', 'too_long', 'carroyage_nouvelle_zone_peche', count(*) FILTER (WHERE length(carroyage_nouvelle_zone_peche) > 50) FROM carroyage_peche
UNION ALL SELECT 'carroyage_peche', 'too_long', 'coarroyage_zone_peche_id', count(*) FILTER (WHERE length(coarroyage_zone_peche_id) > 255) FROM carroyage_peche
UNION ALL SELECT 'navire_moteur' AS table_name, 'duplicate_key' AS rule, 'moteur_id' AS column_name, count(*) AS violations FROM (SELECT moteur_id FROM (SELECT navire_id, m.id AS moteur_id, m.usage, m.marque, m.carburant FROM (SELECT navire_id, unnest(moteurs) AS m FROM navire_peche_anonymise)) WHERE moteur_id IS NOT NULL GROUP BY moteur_id HAVING count(*) > 1)
UNION ALL SELECT 'navire_moteur', 'null_key', 'moteur_id', count(*) FILTER (WHERE moteur_id IS NULL) FROM (SELECT navire_id, m.id AS moteur_id, m.usage, m.marque, m.carburant FROM (SELECT navire_id, unnest(moteurs) AS m FROM navire_peche_anonymise))
UNION ALL SELECT 'navire_moteur', 'too_long', 'moteur_id', count(*) FILTER (WHERE length(moteur_id) > 255) FROM (SELECT navire_id, m.id AS moteur_id, m.usage, m.marque, m.carburant FROM (SELECT navire_id, unnest(moteurs) AS m FROM navire_peche_anonymise))
UNION ALL SELECT 'navire_moteur', 'too_long', 'navire_id', count(*) FILTER (WHERE length(navire_id) > 255) FROM (SELECT navire_id, m.id AS moteur_id, m.usage, m.marque, m.carburant FROM (SELECT navire_id, unnest(moteurs) AS m FROM navire_peche_anonymise))
UNION ALL SELECT 'navire_moteur', 'too_long', 'usage', count(*) FILTER (WHERE length(usage) > 4000) FROM (SELECT navire_id, m.id AS moteur_id, m.usage, m.marque, m.carburant FROM (SELECT navire_id, unnest(moteurs) AS m FROM navire_peche_anonymise))
UNION ALL SELECT 'navire_moteur', 'too_long', 'marque', count(*) FILTER (WHERE length(marque) > 4000) FROM (SELECT navire_id, m.id AS moteur_id, m.usage, m.marque, m.carburant FROM (SELECT navire_id, unnest(moteurs) AS m FROM navire_peche_anonymise))
UNION ALL SELECT 'navire_moteur', 'too_long', 'carburant', count(*) FILTER (WHERE length(carburant) > 255) FROM (SELECT navire_id, m.id AS moteur_id, m.usage, m.marque, m.carburant FROM (SELECT navire_id, unnest(moteurs) AS m FROM navire_peche_anonymise))
UNION ALL SELECT 'navire_moteur', 'orphan', 'navire_id', count(*) FROM (SELECT navire_id, m.id AS moteur_id, m.usage, m.marque, m.carburant FROM (SELECT navire_id, unnest(moteurs) AS m FROM navire_peche_anonymise)) c WHERE c.navire_id IS NOT NULL AND c.navire_id NOT IN (SELECT navire_id FROM navire_peche_anonymise WHERE navire_id IS NOT NULL)
UNION ALL SELECT 'carte_pecherie_specifique' AS table_name, 'duplicate_key' AS rule, 'carte_id, code' AS column_name, count(*) AS violations FROM (SELECT carte_id, code FROM (SELECT carte_id, f.* FROM (SELECT carte_id, unnest(carte_pecherie_specifique_details) AS f FROM pecheur_anonymise)) WHERE carte_id IS NOT NULL AND code IS NOT NULL GROUP BY carte_id, code HAVING count(*) > 1)
UNION ALL SELECT 'carte_pecherie_specifique', 'null_key', 'carte_id', count(*) FILTER (WHERE carte_id IS NULL) FROM (SELECT carte_id, f.* FROM (SELECT carte_id, unnest(carte_pecherie_specifique_details) AS f FROM pecheur_anonymise))
UNION ALL SELECT 'carte_pecherie_specifique', 'null_key', 'code', count(*) FILTER (WHERE code IS NULL) FROM (SELECT carte_id, f.* FROM (SELECT carte_id, unnest(carte_pecherie_specifique_details) AS f FROM pecheur_anonymise))
UNION ALL SELECT 'carte_pecherie_specifique', 'too_long', 'carte_id', count(*) FILTER (WHERE length(carte_id) > 255) FROM (SELECT carte_id, f.* FROM (SELECT carte_id, unnest(carte_pecherie_specifique_details) AS f FROM pecheur_anonymise))
UNION ALL SELECT 'carte_pecherie_specifique', 'too_long', 'code', count(*) FILTER (WHERE length(code) > 255) FROM (SELECT carte_id, f.* FROM (SELECT carte_id, unnest(carte_pecherie_specifique_details) AS f FROM pecheur_anonymise))
UNION ALL SELECT 'carte_pecherie_specifique', 'too_long', 'nom', count(*) FILTER (WHERE length(nom) > 4000) FROM (SELECT carte_id, f.* FROM (SELECT carte_id, unnest(carte_pecherie_specifique_details) AS f FROM pecheur_anonymise))
UNION ALL SELECT 'carte_pecherie_specifique', 'too_long', 'zone', count(*) FILTER (WHERE length(zone) > 4000) FROM (SELECT carte_id, f.* FROM (SELECT carte_id, unnest(carte_pecherie_specifique_details) AS f FROM pecheur_anonymise))
UNION ALL SELECT 'carte_pecherie_specifique', 'too_long', 'taille', count(*) FILTER (WHERE length(taille) > 4000) FROM (SELECT carte_id, f.* FROM (SELECT carte_id, unnest(carte_pecherie_specifique_details) AS f FROM pecheur_anonymise))
UNION ALL SELECT 'carte_pecherie_specifique', 'too_long', 'periode', count(*) FILTER (WHERE length(periode) > 4000) FROM (SELECT carte_id, f.* FROM (SELECT carte_id, unnest(carte_pecherie_specifique_details) AS f FROM pecheur_anonymise))
UNION ALL SELECT 'carte_pecherie_specifique', 'too_long', 'quantite', count(*) FILTER (WHERE length(quantite) > 4000) FROM (SELECT carte_id, f.* FROM (SELECT carte_id, unnest(carte_pecherie_specifique_details) AS f FROM pecheur_anonymise))
UNION ALL SELECT 'carte_pecherie_specifique', 'too_long', 'description', count(*) FILTER (WHERE length(description) > 4000) FROM (SELECT carte_id, f.* FROM (SELECT carte_id, unnest(carte_pecherie_specifique_details) AS f FROM pecheur_anonymise))
UNION ALL SELECT 'carte_pecherie_specifique', 'orphan', 'carte_id', count(*) FROM (SELECT carte_id, f.* FROM (SELECT carte_id, unnest(carte_pecherie_specifique_details) AS f FROM pecheur_anonymise)) c WHERE c.carte_id IS NOT NULL AND c.carte_id NOT IN (SELECT carte_id FROM pecheur_anonymise WHERE carte_id IS NOT NULL)
UNION ALL SELECT 'campagne_frais' AS table_name, 'duplicate_key' AS rule, 'campagne_id, frais_id' AS column_name, count(*) AS violations FROM (SELECT campagne_id, frais_id FROM (SELECT * FROM (SELECT campagne_id, 'mat' AS frais_id, campagne_frais_details[1].mat AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'glace' AS frais_id, campagne_frais_details[1].glace AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'vivre' AS frais_id, campagne_frais_details[1].vivre AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'appats' AS frais_id, campagne_frais_details[1].appats AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'divers' AS frais_id, campagne_frais_details[1].divers AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'stockage' AS frais_id, campagne_frais_details[1].stockage AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'carburant' AS frais_id, campagne_frais_details[1].carburant AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'petit_mat' AS frais_id, campagne_frais_details[1].petit_mat AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'lubrifiant' AS frais_id, campagne_frais_details[1].lubrifiant AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'commerciaux' AS frais_id, campagne_frais_details[1].commerciaux AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'exceptionnel' AS frais_id, campagne_frais_details[1].exceptionnel AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'entretien_bateau' AS frais_id, campagne_frais_details[1].entretien_bateau AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'entretien_moteur' AS frais_id, campagne_frais_details[1].entretien_moteur AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0) WHERE montant IS NOT NULL) WHERE campagne_id IS NOT NULL AND frais_id IS NOT NULL GROUP BY campagne_id, frais_id HAVING count(*) > 1)
UNION ALL SELECT 'campagne_frais', 'null_key', 'campagne_id', count(*) FILTER (WHERE campagne_id IS NULL) FROM (SELECT * FROM (SELECT campagne_id, 'mat' AS frais_id, campagne_frais_details[1].mat AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'glace' AS frais_id, campagne_frais_details[1].glace AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'vivre' AS frais_id, campagne_frais_details[1].vivre AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'appats' AS frais_id, campagne_frais_details[1].appats AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'divers' AS frais_id, campagne_frais_details[1].divers AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'stockage' AS frais_id, campagne_frais_details[1].stockage AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'carburant' AS frais_id, campagne_frais_details[1].carburant AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'petit_mat' AS frais_id, campagne_frais_details[1].petit_mat AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'lubrifiant' AS frais_id, campagne_frais_details[1].lubrifiant AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'commerciaux' AS frais_id, campagne_frais_details[1].commerciaux AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'exceptionnel' AS frais_id, campagne_frais_details[1].exceptionnel AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'entretien_bateau' AS frais_id, campagne_frais_details[1].entretien_bateau AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'entretien_moteur' AS frais_id, campagne_frais_details[1].entretien_moteur AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0) WHERE montant IS NOT NULL)
UNION ALL SELECT 'campagne_frais', 'null_key', 'frais_id', count(*) FILTER (WHERE frais_id IS NULL) FROM (SELECT * FROM (SELECT campagne_id, 'mat' AS frais_id, campagne_frais_details[1].mat AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'glace' AS frais_id, campagne_frais_details[1].glace AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'vivre' AS frais_id, campagne_frais_details[1].vivre AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'appats' AS frais_id, campagne_frais_details[1].appats AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'divers' AS frais_id, campagne_frais_details[1].divers AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'stockage' AS frais_id, campagne_frais_details[1].stockage AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'carburant' AS frais_id, campagne_frais_details[1].carburant AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'petit_mat' AS frais_id, campagne_frais_details[1].petit_mat AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'lubrifiant' AS frais_id, campagne_frais_details[1].lubrifiant AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'commerciaux' AS frais_id, campagne_frais_details[1].commerciaux AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'exceptionnel' AS frais_id, campagne_frais_details[1].exceptionnel AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'entretien_bateau' AS frais_id, campagne_frais_details[1].entretien_bateau AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'entretien_moteur' AS frais_id, campagne_frais_details[1].entretien_moteur AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0) WHERE montant IS NOT NULL)
UNION ALL SELECT 'campagne_frais', 'too_long', 'campagne_id', count(*) FILTER (WHERE length(campagne_id) > 255) FROM (SELECT * FROM (SELECT campagne_id, 'mat' AS frais_id, campagne_frais_details[1].mat AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'glace' AS frais_id, campagne_frais_details[1].glace AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'vivre' AS frais_id, campagne_frais_details[1].vivre AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'appats' AS frais_id, campagne_frais_details[1].appats AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'divers' AS frais_id, campagne_frais_details[1].divers AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'stockage' AS frais_id, campagne_frais_details[1].stockage AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'carburant' AS frais_id, campagne_frais_details[1].carburant AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'petit_mat' AS frais_id, campagne_frais_details[1].petit_mat AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'lubrifiant' AS frais_id, campagne_frais_details[1].lubrifiant AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'commerciaux' AS frais_id, campagne_frais_details[1].commerciaux AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'exceptionnel' AS frais_id, campagne_frais_details[1].exceptionnel AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'entretien_bateau' AS frais_id, campagne_frais_details[1].entretien_bateau AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'entretien_moteur' AS frais_id, campagne_frais_details[1].entretien_moteur AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0) WHERE montant IS NOT NULL)
UNION ALL SELECT 'campagne_frais', 'too_long', 'frais_id', count(*) FILTER (WHERE length(frais_id) > 255) FROM (SELECT * FROM (SELECT campagne_id, 'mat' AS frais_id, campagne_frais_details[1].mat AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'glace' AS frais_id, campagne_frais_details[1].glace AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'vivre' AS frais_id, campagne_frais_details[1].vivre AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'appats' AS frais_id, campagne_frais_details[1].appats AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'divers' AS frais_id, campagne_frais_details[1].divers AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'stockage' AS frais_id, campagne_frais_details[1].stockage AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'carburant' AS frais_id, campagne_frais_details[1].carburant AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'petit_mat' AS frais_id, campagne_frais_details[1].petit_mat AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'lubrifiant' AS frais_id, campagne_frais_details[1].lubrifiant AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'commerciaux' AS frais_id, campagne_frais_details[1].commerciaux AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'exceptionnel' AS frais_id, campagne_frais_details[1].exceptionnel AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'entretien_bateau' AS frais_id, campagne_frais_details[1].entretien_bateau AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'entretien_moteur' AS frais_id, campagne_frais_details[1].entretien_moteur AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0) WHERE montant IS NOT NULL)
UNION ALL SELECT 'campagne_frais', 'orphan', 'campagne_id', count(*) FROM (SELECT * FROM (SELECT campagne_id, 'mat' AS frais_id, campagne_frais_details[1].mat AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'glace' AS frais_id, campagne_frais_details[1].glace AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'vivre' AS frais_id, campagne_frais_details[1].vivre AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'appats' AS frais_id, campagne_frais_details[1].appats AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'divers' AS frais_id, campagne_frais_details[1].divers AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'stockage' AS frais_id, campagne_frais_details[1].stockage AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'carburant' AS frais_id, campagne_frais_details[1].carburant AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'petit_mat' AS frais_id, campagne_frais_details[1].petit_mat AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'lubrifiant' AS frais_id, campagne_frais_details[1].lubrifiant AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'commerciaux' AS frais_id, campagne_frais_details[1].commerciaux AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'exceptionnel' AS frais_id, campagne_frais_details[1].exceptionnel AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'entretien_bateau' AS frais_id, campagne_frais_details[1].entretien_bateau AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0 UNION ALL SELECT campagne_id, 'entretien_moteur' AS frais_id, campagne_frais_details[1].entretien_moteur AS montant FROM campagne_peche WHERE len(campagne_frais_details) > 0) WHERE montant IS NOT NULL) c WHERE c.campagne_id IS NOT NULL AND c.campagne_id NOT IN (SELECT campagne_id FROM campagne_peche WHERE campagne_id IS NOT NULL)
UNION ALL SELECT 'capture_zone' AS table_name, 'duplicate_key' AS rule, 'capture_id, zone_peche_id' AS column_name, count(*) AS violations FROM (SELECT capture_id, zone_peche_id FROM (SELECT capture_id, z.zone_peche_id, z.label FROM (SELECT capture_id, unnest(capture_zone_details) AS z FROM capture_peche)) WHERE capture_id IS NOT NULL AND zone_peche_id IS NOT NULL GROUP BY capture_id, zone_peche_id HAVING count(*) > 1)
UNION ALL SELECT 'capture_zone', 'null_key', 'capture_id', count(*) FILTER (WHERE capture_id IS NULL) FROM (SELECT capture_id, z.zone_peche_id, z.label FROM (SELECT capture_id, unnest(capture_zone_details) AS z FROM capture_peche))
UNION ALL SELECT 'capture_zone', 'null_key', 'zone_peche_id', count(*) FILTER (WHERE zone_peche_id IS NULL) FROM (SELECT capture_id, z.zone_peche_id, z.label FROM (SELECT capture_id, unnest(capture_zone_details) AS z FROM capture_peche))
UNION ALL SELECT 'capture_zone', 'too_long', 'capture_id', count(*) FILTER (WHERE length(capture_id) > 255) FROM (SELECT capture_id, z.zone_peche_id, z.label FROM (SELECT capture_id, unnest(capture_zone_details) AS z FROM capture_peche))
UNION ALL SELECT 'capture_zone', 'too_long', 'zone_peche_id', count(*) FILTER (WHERE length(zone_peche_id) > 255) FROM (SELECT capture_id, z.zone_peche_id, z.label FROM (SELECT capture_id, unnest(capture_zone_details) AS z FROM capture_peche))
UNION ALL SELECT 'capture_zone', 'too_long', 'label', count(*) FILTER (WHERE length(label) > 4000) FROM (SELECT capture_id, z.zone_peche_id, z.label FROM (SELECT capture_id, unnest(capture_zone_details) AS z FROM capture_peche))
UNION ALL SELECT 'capture_zone', 'orphan', 'capture_id', count(*) FROM (SELECT capture_id, z.zone_peche_id, z.label FROM (SELECT capture_id, unnest(capture_zone_details) AS z FROM capture_peche)) c WHERE c.capture_id IS NOT NULL AND c.capture_id NOT IN (SELECT capture_id FROM capture_peche WHERE capture_id IS NOT NULL)
UNION ALL SELECT 'navire_peche_anonymise', 'too_long', 'row_hash', count(*) FILTER (WHERE length(row_hash) > 255) FROM navire_peche_anonymise
UNION ALL SELECT 'campagne_peche', 'too_long', 'row_hash', count(*) FILTER (WHERE length(row_hash) > 255) FROM campagne_peche
UNION ALL SELECT 'carroyage_peche', 'too_long', 'row_hash', count(*) FILTER (WHERE length(row_hash) > 255) FROM carroyage_peche
) WHERE violations > 0
