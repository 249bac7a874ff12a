-- Licences active on 2026-06-30 that no trip names by then, with their captain's latest trip.
WITH t AS (SELECT * FROM campagne_peche WHERE campagne_date_debut IS NULL OR campagne_date_debut <= DATE '2026-06-30'), last AS (
    SELECT capitaine_id, max(campagne_date_debut) AS last_trip FROM t JOIN pecheur_anonymise ON carte_id = campagne_carte_id GROUP BY 1
), active AS (
    SELECT carte_id, capitaine_id, min(carte_date_delivrance) AS date_delivrance FROM pecheur_anonymise
    WHERE capitaine_id IS NOT NULL AND regexp_replace(carte_annee, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '2026'
      AND carte_autorisation_statut IS NULL AND carte_date_delivrance <= DATE '2026-06-30' GROUP BY 1, 2
)
SELECT carte_id, capitaine_id, date_delivrance, last_trip FROM active LEFT JOIN last USING (capitaine_id)
WHERE carte_id NOT IN (SELECT campagne_carte_id FROM t WHERE campagne_carte_id IS NOT NULL)
