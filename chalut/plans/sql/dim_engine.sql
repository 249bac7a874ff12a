-- One row per engine with its vessel and cut texts, plus the unknown member.
SELECT m.id AS moteur_id, navire_id, substr(m.usage, 1, 200) AS usage_moteur,
       substr(m.marque, 1, 200) AS marque, substr(m.carburant, 1, 60) AS carburant
FROM (SELECT navire_id, unnest(moteurs) AS m FROM navire_peche_anonymise)
UNION ALL SELECT NULL, NULL, 'Inconnu', 'Inconnue', 'Inconnu'
