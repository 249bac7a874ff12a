-- Active captains and their mean age per all-digit licence year up to 2026, each year
-- evaluated at the earlier of 2026-06-30 and 31 December of that year.
WITH lic AS (
    SELECT *, regexp_replace(carte_annee, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS y FROM pecheur_anonymise
), years AS (
    SELECT DISTINCT CAST(y AS INTEGER) AS annee FROM lic
    WHERE regexp_full_match(y, '[0-9]+') AND length(y) <= 9 AND CAST(y AS INTEGER) BETWEEN 0 AND 2026
), ev AS (
    SELECT annee, CASE WHEN annee < 2026 THEN make_date(annee, 12, 31) ELSE DATE '2026-06-30' END AS r
    FROM years
), person AS (
    SELECT pid, max(b) AS birth FROM (
        SELECT capitaine_id AS pid, capitaine_date_naissance AS b FROM pecheur_anonymise
        UNION ALL SELECT patron_pecheur_id, patron_pecheur_date_naissance FROM pecheur_anonymise)
    WHERE pid IS NOT NULL GROUP BY pid
), act AS (
    SELECT DISTINCT ev.annee, ev.r, lic.capitaine_id
    FROM ev JOIN lic ON lic.y = lpad(CAST(year(ev.r) AS VARCHAR), 4, '0')
    WHERE lic.capitaine_id IS NOT NULL AND lic.carte_autorisation_statut IS NULL
      AND lic.carte_date_delivrance <= ev.r
), agg AS (
    SELECT act.annee, count(DISTINCT act.capitaine_id) AS n,
           avg(CASE WHEN p.birth IS NOT NULL AND p.birth <= act.r THEN year(act.r) - year(p.birth) END) AS a
    FROM act LEFT JOIN person p ON p.pid = act.capitaine_id GROUP BY 1
)
SELECT ev.annee, CAST(coalesce(agg.n, 0) AS BIGINT) AS active_captains, CAST(agg.a AS DOUBLE) AS mean_age
FROM ev LEFT JOIN agg ON agg.annee = ev.annee
ORDER BY annee
