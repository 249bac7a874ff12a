-- One row per engine element, carrying its vessel id.
SELECT m.id AS moteur_id, navire_id, m.usage, m.marque, m.carburant
FROM (SELECT navire_id, unnest(moteurs) AS m FROM navire_peche_anonymise)
