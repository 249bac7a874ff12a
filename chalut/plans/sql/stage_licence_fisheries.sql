-- One row per specific-fishery element of each licence.
SELECT carte_id, f.code, f.nom, f.zone, f.taille, f.periode, f.quantite, f.description
FROM (SELECT carte_id, unnest(carte_pecherie_specifique_details) AS f FROM pecheur_anonymise)
