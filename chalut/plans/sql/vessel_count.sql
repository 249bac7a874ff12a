-- Distinct known vessels.
SELECT CAST(count(DISTINCT navire_id) AS BIGINT) AS vessels FROM navire_peche_anonymise
