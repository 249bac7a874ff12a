-- Row counts of the 17 warehouse tables rebuilt from an accepted staging load.
WITH wh(table_name, row_count) AS (
    SELECT 'dim_calendar', 22281
    UNION ALL SELECT 'dim_municipality', count(DISTINCT c) + 1 FROM (
        SELECT trim(capitaine_commune, ' ') AS c FROM pecheur_anonymise
        UNION ALL SELECT trim(patron_pecheur_commune, ' ') FROM pecheur_anonymise
        UNION ALL SELECT trim(carte_autorisation_commune, ' ') FROM pecheur_anonymise) WHERE c <> ''
    UNION ALL SELECT 'dim_person', count(DISTINCT pid) + 1 FROM (
        SELECT capitaine_id AS pid FROM pecheur_anonymise UNION ALL SELECT patron_pecheur_id FROM pecheur_anonymise)
    UNION ALL SELECT 'dim_licence', count(*) + 1 FROM pecheur_anonymise
    UNION ALL SELECT 'dim_vessel', count(*) + 1 FROM navire_peche_anonymise
    UNION ALL SELECT 'dim_engine', coalesce(sum(len(moteurs)), 0) + 1 FROM navire_peche_anonymise
    UNION ALL SELECT 'dim_species', count(*) + 1 FROM (
        SELECT DISTINCT capture_categorie_code, substr(capture_produit, 1, 400) FROM capture_peche
        WHERE capture_categorie_code IS NOT NULL)
    UNION ALL SELECT 'dim_technique', count(*) + 1 FROM (
        SELECT DISTINCT substr(capture_technique, 1, 200), substr(capture_transformation, 1, 200) FROM capture_peche
        WHERE capture_technique IS NOT NULL OR capture_transformation IS NOT NULL)
    UNION ALL SELECT 'dim_fishing_zone', count(DISTINCT z.zone_peche_id) + 1
        FROM (SELECT unnest(capture_zone_details) AS z FROM capture_peche)
    UNION ALL SELECT 'dim_grid_cell', count(*) FROM carroyage_peche
    UNION ALL SELECT 'dim_fishery', count(DISTINCT f.code) + 1
        FROM (SELECT unnest(carte_pecherie_specifique_details) AS f FROM pecheur_anonymise)
    UNION ALL SELECT 'fact_licence', count(*) FROM pecheur_anonymise
    UNION ALL SELECT 'fact_trip', count(*) FROM campagne_peche
    UNION ALL SELECT 'fact_catch', count(*) FROM capture_peche
    UNION ALL SELECT 'fact_expense', count(*) FROM (
        SELECT unnest([o.mat, o.glace, o.vivre, o.appats, o.divers, o.stockage, o.carburant, o.petit_mat,
                       o.lubrifiant, o.commerciaux, o.exceptionnel, o.entretien_bateau, o.entretien_moteur]) AS v
        FROM (SELECT campagne_frais_details[1] AS o FROM campagne_peche WHERE len(campagne_frais_details) > 0))
        WHERE v IS NOT NULL
    UNION ALL SELECT 'bridge_catch_zone', count(*) FROM (
        SELECT DISTINCT capture_id, z.zone_peche_id
        FROM (SELECT capture_id, unnest(capture_zone_details) AS z FROM capture_peche)
        WHERE z.zone_peche_id IS NOT NULL)
    UNION ALL SELECT 'bridge_licence_fishery', count(*) FROM (
        SELECT DISTINCT carte_id, f.code
        FROM (SELECT carte_id, unnest(carte_pecherie_specifique_details) AS f FROM pecheur_anonymise))
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM wh
