-- Grid cells with their declared columns as read.
SELECT carroyage_id, carroyage_repartition_commune_ancien_carroyage, carroyage_commune, carroyage_eth,
       carroyage_zone_peche, carroyage_nouvelle_zone_peche, coarroyage_zone_peche_id, row_hash,
       carroyage_repartition_commune_nouveau_carroyage, carroyage_superficie_commune_associee_km2,
       carroyage_superficie_intersectee_km2, carroyage_superficie_nv_carroyage_km2
FROM carroyage_peche
