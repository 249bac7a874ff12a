-- One row per (trip, species) with labels, period, captain and catch totals.
WITH trip AS (
    SELECT t.campagne_id, l.capitaine_id,
           CASE WHEN year(t.campagne_date_debut) BETWEEN 1990 AND 2050 THEN t.campagne_date_debut END AS d0
    FROM campagne_peche t LEFT JOIN pecheur_anonymise l ON l.carte_id = t.campagne_carte_id
), species AS (
    SELECT capture_categorie_code AS code, substr(capture_produit, 1, 400) AS produit,
           max(capture_categorie_nom) AS nom
    FROM capture_peche WHERE capture_categorie_code IS NOT NULL GROUP BY 1, 2
), c AS (
    SELECT capture_campagne_id AS campagne_id, capture_categorie_code AS code,
           CASE WHEN capture_categorie_code IS NOT NULL THEN substr(capture_produit, 1, 400) END AS produit,
           capture_id, capture_nombre, capture_poids_entier_total, capture_valeurxpf
    FROM capture_peche WHERE capture_campagne_id IS NOT NULL
), g AS (
    SELECT campagne_id, code, produit, count(DISTINCT capture_id) AS n, sum(capture_nombre) AS q,
           sum(capture_poids_entier_total) AS w, sum(capture_valeurxpf) AS v
    FROM c GROUP BY 1, 2, 3
)
SELECT g.campagne_id, g.code AS categorie_code, g.produit AS produit_key,
       CASE WHEN g.code IS NULL THEN 'Inconnue' ELSE coalesce(species.nom, 'Non renseigné') END
           AS categorie_nom,
       CASE WHEN g.code IS NULL THEN 'Inconnu' ELSE coalesce(g.produit, 'Non renseigné') END AS produit,
       CAST(year(trip.d0) AS INTEGER) AS annee, CAST(month(trip.d0) AS INTEGER) AS mois,
       trip.capitaine_id, CAST(g.n AS INTEGER) AS nombre_captures, g.q AS quantite_capturee,
       g.w AS poids_capture, g.v AS valeur_captures
FROM g LEFT JOIN trip ON trip.campagne_id = g.campagne_id
LEFT JOIN species ON species.code = g.code AND species.produit IS NOT DISTINCT FROM g.produit
