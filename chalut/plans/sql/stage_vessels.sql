-- Vessels with their nine scalar columns as read.
SELECT navire_id, categorie_navigation, constructeur, materiau, navire_annee_construction, navire_origine,
       navire_jauge_brute, navire_longueur, row_hash
FROM navire_peche_anonymise
