-- First 12 hex digits of the SHA-1 of the nine reporting view counts, 'name=count' joined by ';'.
WITH persons AS (SELECT count(DISTINCT pid) + 1 AS n FROM (
        SELECT capitaine_id AS pid FROM pecheur_anonymise
        UNION ALL SELECT patron_pecheur_id FROM pecheur_anonymise)),
engines AS (SELECT coalesce(sum(len(moteurs)), 0) + 1 AS n FROM navire_peche_anonymise),
zones AS (SELECT count(*) AS n FROM (
        SELECT DISTINCT capture_id, z.zone_peche_id
        FROM (SELECT capture_id, unnest(capture_zone_details) AS z FROM capture_peche)
        WHERE z.zone_peche_id IS NOT NULL)),
trip_species AS (SELECT count(*) AS n FROM (
        SELECT DISTINCT capture_campagne_id, capture_categorie_code,
               CASE WHEN capture_categorie_code IS NOT NULL THEN substr(capture_produit, 1, 400) END
        FROM capture_peche WHERE capture_campagne_id IS NOT NULL)),
expenses AS (SELECT count(*) AS n FROM (
        SELECT unnest([o.mat, o.glace, o.vivre, o.appats, o.divers, o.stockage, o.carburant, o.petit_mat,
                       o.lubrifiant, o.commerciaux, o.exceptionnel, o.entretien_bateau, o.entretien_moteur]) AS v
        FROM (SELECT campagne_frais_details[1] AS o FROM campagne_peche WHERE len(campagne_frais_details) > 0))
        WHERE v IS NOT NULL)
SELECT substr(sha1(
    'cartes=' || (SELECT count(*) FROM pecheur_anonymise)
    || ';personnes=' || (SELECT n FROM persons)
    || ';navires=' || ((SELECT count(*) FROM navire_peche_anonymise) + 1)
    || ';moteurs=' || (SELECT n FROM engines)
    || ';captures=' || (SELECT count(*) FROM capture_peche)
    || ';zones=' || (SELECT n FROM zones)
    || ';campagnes=' || (SELECT count(*) FROM campagne_peche)
    || ';captures_campagne=' || (SELECT n FROM trip_species)
    || ';frais=' || (SELECT n FROM expenses)), 1, 12) AS fingerprint
