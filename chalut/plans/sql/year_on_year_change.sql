-- Headline figures on 2026-06-30 and one year earlier, with their percentage change.
WITH days(tag, day, y0) AS (VALUES ('cur', DATE '2026-06-30', DATE '2026-01-01'),
                                   ('prev', DATE '2025-06-30', DATE '2025-01-01')),
person AS (
    SELECT pid, max(b) AS birth FROM (
        SELECT capitaine_id AS pid, capitaine_date_naissance AS b FROM pecheur_anonymise
        UNION ALL SELECT patron_pecheur_id, patron_pecheur_date_naissance FROM pecheur_anonymise)
    WHERE pid IS NOT NULL GROUP BY pid
), active AS (
    SELECT DISTINCT d.tag, d.day, l.capitaine_id
    FROM days d JOIN pecheur_anonymise l
      ON regexp_replace(l.carte_annee, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = CAST(year(d.day) AS VARCHAR)
    WHERE l.capitaine_id IS NOT NULL AND l.carte_autorisation_statut IS NULL
      AND l.carte_date_delivrance <= d.day
), people AS (
    SELECT d.tag, count(a.capitaine_id) AS active_captains,
           avg(CASE WHEN p.birth IS NOT NULL AND p.birth <= d.day THEN year(d.day) - year(p.birth) END) AS mean_age
    FROM days d LEFT JOIN active a ON a.tag = d.tag LEFT JOIN person p ON p.pid = a.capitaine_id
    GROUP BY d.tag
), perf AS (
    SELECT campagne_id, campagne_jours_mer AS jm, campagne_recette AS rec, campagne_depense AS dep,
           campagne_benefice AS ben,
           CASE WHEN year(campagne_date_debut) BETWEEN 1990 AND 2050 THEN campagne_date_debut END AS d0
    FROM campagne_peche
), ytd AS (
    SELECT d.tag, count(perf.campagne_id) AS trips, sum(jm) AS sea_days, sum(rec) AS revenue,
           sum(dep) AS cost, sum(ben) AS profit
    FROM days d LEFT JOIN perf ON perf.d0 BETWEEN d.y0 AND d.day GROUP BY d.tag
), fig AS (
    SELECT p.tag, CAST(p.active_captains AS DOUBLE) AS active_captains, CAST(y.trips AS DOUBLE) AS trips,
           y.sea_days, y.revenue, y.cost, y.profit, CAST(p.mean_age AS DOUBLE) AS mean_age
    FROM people p JOIN ytd y ON y.tag = p.tag
), pairs AS (
    SELECT o, measure, c, pr FROM (
        SELECT 1 AS o, 'active_captains' AS measure, cur.active_captains AS c, prev.active_captains AS pr
        FROM fig cur, fig prev WHERE cur.tag = 'cur' AND prev.tag = 'prev'
        UNION ALL SELECT 2, 'trips', cur.trips, prev.trips FROM fig cur, fig prev
            WHERE cur.tag = 'cur' AND prev.tag = 'prev'
        UNION ALL SELECT 3, 'sea_days', cur.sea_days, prev.sea_days FROM fig cur, fig prev
            WHERE cur.tag = 'cur' AND prev.tag = 'prev'
        UNION ALL SELECT 4, 'revenue', cur.revenue, prev.revenue FROM fig cur, fig prev
            WHERE cur.tag = 'cur' AND prev.tag = 'prev'
        UNION ALL SELECT 5, 'cost', cur.cost, prev.cost FROM fig cur, fig prev
            WHERE cur.tag = 'cur' AND prev.tag = 'prev'
        UNION ALL SELECT 6, 'profit', cur.profit, prev.profit FROM fig cur, fig prev
            WHERE cur.tag = 'cur' AND prev.tag = 'prev'
        UNION ALL SELECT 7, 'mean_age', cur.mean_age, prev.mean_age FROM fig cur, fig prev
            WHERE cur.tag = 'cur' AND prev.tag = 'prev')
)
SELECT measure, c AS current, pr AS previous,
       CASE WHEN c IS NULL OR pr IS NULL OR pr = 0 THEN NULL ELSE (c - pr) / abs(pr) * 100 END AS change_pct
FROM pairs
