-- Reference price with fallback, district, city and flag columns.
SELECT id_mutation, prix_m2_reference_12m,
       CASE WHEN nb_ventes_commune_12m >= 5 THEN 'commune' ELSE 'departement' END AS source_reference_prix,
       CASE WHEN TRY_CAST(code_commune AS INT) BETWEEN 75101 AND 75120
              OR TRY_CAST(code_commune AS INT) BETWEEN 13201 AND 13216 THEN TRY_CAST(code_commune AS INT) % 100
            WHEN TRY_CAST(code_commune AS INT) BETWEEN 69381 AND 69389 THEN TRY_CAST(code_commune AS INT) % 100 - 80
       END AS arrondissement,
       CASE WHEN TRY_CAST(code_commune AS INT) BETWEEN 75101 AND 75120 THEN 'Paris'
            WHEN TRY_CAST(code_commune AS INT) BETWEEN 13201 AND 13216 THEN 'Marseille'
            WHEN TRY_CAST(code_commune AS INT) BETWEEN 69381 AND 69389 THEN 'Lyon' ELSE nom_commune END AS ville,
       nature_mutation = 'Vente en l''état futur d''achèvement' AS est_vefa,
       surface_bati / nullif(nb_pieces, 0) AS surface_moyenne_piece,
       coalesce(surface_terrain > 0, false) AS a_terrain
FROM (@@gold_market_rows@@)
