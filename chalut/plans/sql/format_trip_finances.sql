-- Trip money and dates as display text (narrow no-break space groups, decimal comma).
SELECT campagne_id,
       coalesce(strftime(campagne_date_debut, '%d/%m/%Y'), '–') AS date_debut,
       coalesce(strftime(campagne_date_debut, '%m/%Y'), '–') AS mois,
       CASE WHEN campagne_recette IS NULL OR isnan(campagne_recette) THEN '–'
            ELSE replace(replace(replace(format('{:,.2f}', round(campagne_recette, 2) + 0.0), ',', '#'),
                                 '.', ','), '#', chr(8239)) END AS recette,
       CASE WHEN campagne_depense IS NULL OR isnan(campagne_depense) THEN '–'
            ELSE replace(replace(replace(format('{:,.2f}', round(campagne_depense, 2) + 0.0), ',', '#'),
                                 '.', ','), '#', chr(8239)) END AS depense,
       CASE WHEN campagne_benefice IS NULL OR isnan(campagne_benefice) THEN '–'
            ELSE replace(replace(replace(format('{:,.2f}', round(campagne_benefice, 2) + 0.0), ',', '#'),
                                 '.', ','), '#', chr(8239)) END AS benefice
FROM campagne_peche WHERE campagne_id IS NOT NULL
