-- One row per trip: start calendar, dates, captain with municipality and sex, effort,
-- declared money and catch totals.
WITH trip AS (
    SELECT t.*, l.capitaine_id,
           CASE WHEN year(t.campagne_date_debut) BETWEEN 1990 AND 2050 THEN t.campagne_date_debut END AS d0,
           CASE WHEN year(t.campagne_date_fin) BETWEEN 1990 AND 2050 THEN t.campagne_date_fin END AS d1
    FROM campagne_peche t LEFT JOIN pecheur_anonymise l ON l.carte_id = t.campagne_carte_id
), roles AS (
    SELECT capitaine_id AS pid, capitaine_commune AS c, capitaine_sexe AS s FROM pecheur_anonymise
    UNION ALL SELECT patron_pecheur_id, patron_pecheur_commune, patron_pecheur_sexe FROM pecheur_anonymise
), person AS (
    SELECT pid, max(CASE WHEN trim(c, ' ') <> '' THEN trim(c, ' ') END) AS commune, max(s) AS sexe
    FROM roles WHERE pid IS NOT NULL GROUP BY pid
), catches AS (
    SELECT capture_campagne_id AS campagne_id, count(DISTINCT capture_id) AS n,
           sum(capture_nombre) AS q, sum(capture_poids_entier_total) AS w, sum(capture_valeurxpf) AS v
    FROM capture_peche WHERE capture_campagne_id IS NOT NULL GROUP BY 1
)
SELECT trip.campagne_id, trip.campagne_carte_id AS carte_id,
       CAST(year(d0) AS INTEGER) AS annee, CAST(month(d0) AS INTEGER) AS mois,
       CAST(quarter(d0) AS INTEGER) AS trimestre, d0 AS date_debut, d1 AS date_fin,
       trip.capitaine_id,
       coalesce(person.commune, 'Non renseignée') AS capitaine_commune,
       CASE WHEN person.sexe IS NULL OR person.sexe = 'Inconnu' THEN 'Non renseigné' ELSE person.sexe END
           AS capitaine_sexe,
       CAST(CASE WHEN campagne_date_fin >= campagne_date_debut
                 THEN campagne_date_fin - campagne_date_debut END AS INTEGER) AS duree_jours,
       campagne_jours_mer AS jours_mer, campagne_jours_peche AS jours_peche,
       campagne_nbre_equipage AS nbre_equipage, campagne_nbr_femme_abord AS nbr_femme_abord,
       CAST(coalesce(catches.n, 0) AS INTEGER) AS nombre_captures,
       catches.q AS quantite_capturee_total, catches.w AS poids_capture_total,
       catches.v AS valeur_captures_total,
       campagne_benefice, campagne_depense, campagne_recette
FROM trip
LEFT JOIN person ON person.pid = trip.capitaine_id
LEFT JOIN catches ON catches.campagne_id = trip.campagne_id
