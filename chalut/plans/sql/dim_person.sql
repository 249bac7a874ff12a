-- One row per captain or owner id with consolidated attributes, plus the unknown member.
WITH roles AS (
    SELECT capitaine_id AS pid, capitaine_commune AS c, capitaine_date_naissance AS b,
           capitaine_sexe AS s, true AS cap FROM pecheur_anonymise
    UNION ALL
    SELECT patron_pecheur_id, patron_pecheur_commune, patron_pecheur_date_naissance,
           patron_pecheur_sexe, false FROM pecheur_anonymise
), p AS (
    SELECT pid AS personne_id,
           max(CASE WHEN trim(c, ' ') <> '' THEN trim(c, ' ') END) AS commune,
           max(b) AS date_naissance, max(s) AS sexe,
           bool_or(cap) AS est_capitaine, bool_or(NOT cap) AS est_patron
    FROM roles WHERE pid IS NOT NULL GROUP BY pid
)
SELECT personne_id, commune, date_naissance,
       CASE WHEN year(date_naissance) BETWEEN 1900 AND 2030 THEN CAST(year(date_naissance) AS INTEGER) END
           AS annee_naissance,
       sexe, est_capitaine, est_patron
FROM p
UNION ALL SELECT NULL, NULL, NULL, NULL, 'Inconnu', false, false
