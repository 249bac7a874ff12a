-- Total expense amount and share per expense type.
WITH e AS (
    SELECT campagne_id, campagne_frais_details[1] AS o FROM campagne_peche
    WHERE len(campagne_frais_details) > 0
), rows AS (
    SELECT * FROM (
        SELECT campagne_id, 'Matériel' AS nature, o.mat AS montant FROM e
        UNION ALL SELECT campagne_id, 'Glace', o.glace FROM e
        UNION ALL SELECT campagne_id, 'Vivres', o.vivre FROM e
        UNION ALL SELECT campagne_id, 'Appâts', o.appats FROM e
        UNION ALL SELECT campagne_id, 'Divers', o.divers FROM e
        UNION ALL SELECT campagne_id, 'Stockage', o.stockage FROM e
        UNION ALL SELECT campagne_id, 'Carburant', o.carburant FROM e
        UNION ALL SELECT campagne_id, 'Petit matériel', o.petit_mat FROM e
        UNION ALL SELECT campagne_id, 'Lubrifiant', o.lubrifiant FROM e
        UNION ALL SELECT campagne_id, 'Frais commerciaux', o.commerciaux FROM e
        UNION ALL SELECT campagne_id, 'Frais exceptionnels', o.exceptionnel FROM e
        UNION ALL SELECT campagne_id, 'Entretien du bateau', o.entretien_bateau FROM e
        UNION ALL SELECT campagne_id, 'Entretien du moteur', o.entretien_moteur FROM e
    ) WHERE montant IS NOT NULL
), x AS (
    SELECT r.*, t.campagne_jours_mer AS jours_mer,
           CASE WHEN year(t.campagne_date_debut) BETWEEN 1990 AND 2050 THEN year(t.campagne_date_debut) END AS annee
    FROM rows r LEFT JOIN campagne_peche t ON t.campagne_id = r.campagne_id
), g AS (SELECT nature AS nature_frais, sum(montant) AS amount FROM x GROUP BY 1)
SELECT nature_frais, amount,
       CASE WHEN sum(amount) OVER () <> 0 THEN 100.0 * amount / sum(amount) OVER () END AS share_pct
FROM g
ORDER BY amount DESC NULLS LAST, nature_frais
