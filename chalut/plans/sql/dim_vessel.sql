-- One row per vessel with parsed build year, valid length and tonnage, length band and
-- engine count, plus the unknown member.
WITH eng AS (
    SELECT navire_id, count(*) AS n
    FROM (SELECT navire_id, unnest(moteurs) AS m FROM navire_peche_anonymise)
    GROUP BY navire_id
), v AS (
    SELECT *, trim(navire_annee_construction, ' ') AS y,
           CASE WHEN navire_longueur > 0 THEN navire_longueur END AS len
    FROM navire_peche_anonymise
)
SELECT v.navire_id,
       CASE WHEN regexp_full_match(y, '[+-]?[0-9]+')
                 AND TRY_CAST(y AS HUGEINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(y AS INTEGER) END AS annee_construction,
       len AS longueur,
       CASE WHEN len IS NULL THEN 'Inconnue' WHEN len < 6 THEN 'Moins de 6 m'
            WHEN len < 10 THEN '6 à 10 m' WHEN len < 15 THEN '10 à 15 m' ELSE '15 m et plus' END
           AS tranche_longueur,
       CASE WHEN navire_jauge_brute > 0 THEN navire_jauge_brute END AS jauge_brute,
       navire_origine AS origine, categorie_navigation, materiau, constructeur,
       CAST(coalesce(eng.n, 0) AS INTEGER) AS nb_moteurs
FROM v LEFT JOIN eng ON eng.navire_id = v.navire_id
UNION ALL SELECT NULL, NULL, NULL, 'Inconnue', NULL, NULL, NULL, NULL, NULL, 0
