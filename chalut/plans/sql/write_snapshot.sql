-- Records written per dataset (each read back one for one).
SELECT 'navire_peche_anonymise' AS dataset, CAST(count(*) AS BIGINT) AS rows_written FROM navire_peche_anonymise
UNION ALL SELECT 'pecheur_anonymise', count(*) FROM pecheur_anonymise
UNION ALL SELECT 'campagne_peche', count(*) FROM campagne_peche
UNION ALL SELECT 'capture_peche', count(*) FROM capture_peche
UNION ALL SELECT 'carroyage_peche', count(*) FROM carroyage_peche
