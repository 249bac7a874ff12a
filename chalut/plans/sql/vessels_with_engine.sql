-- Distinct vessels with at least one recorded engine.
SELECT CAST(count(DISTINCT navire_id) AS BIGINT) AS vessels
FROM (SELECT navire_id, unnest(moteurs) AS m FROM navire_peche_anonymise)
