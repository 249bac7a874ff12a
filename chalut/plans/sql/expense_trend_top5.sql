-- Yearly amounts of the five leading expense types, the rest folded into 'Autres natures'.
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
    SELECT r.nature, r.montant,
           CASE WHEN year(t.campagne_date_debut) BETWEEN 1990 AND 2050 THEN year(t.campagne_date_debut) END AS annee
    FROM rows r LEFT JOIN campagne_peche t ON t.campagne_id = r.campagne_id
), grid AS (SELECT annee, nature, sum(montant) AS amount FROM x WHERE annee IS NOT NULL GROUP BY 1, 2),
totals AS (SELECT nature, sum(montant) AS amount FROM x GROUP BY 1),
leaders AS (
    SELECT nature, row_number() OVER (ORDER BY amount DESC NULLS LAST, nature) AS o
    FROM totals WHERE nature IN (SELECT nature FROM grid) QUALIFY o <= 5
), years AS (SELECT DISTINCT annee FROM grid),
series AS (
    SELECT nature AS series, o FROM leaders
    UNION ALL SELECT 'Autres natures', 6 WHERE EXISTS (
        SELECT 1 FROM grid WHERE nature NOT IN (SELECT nature FROM leaders))
)
SELECT CAST(y.annee AS INTEGER) AS annee, s.series,
       coalesce((SELECT sum(amount) FROM grid g WHERE g.annee = y.annee AND
                 CASE WHEN s.series = 'Autres natures' THEN g.nature NOT IN (SELECT nature FROM leaders)
                      ELSE g.nature = s.series END), 0.0) AS amount
FROM years y, series s
ORDER BY annee, s.o
