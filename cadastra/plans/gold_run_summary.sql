-- Counts at each gate of the gold build.
WITH s AS (SELECT valeur_fonciere / nullif(surface_bati, 0) AS prix_m2 FROM (@@silver_sales@@)),
g AS (@@gold_market_rows@@)
SELECT (SELECT count(*) FROM s) AS n_entree,
       (SELECT count(*) FROM s WHERE prix_m2 BETWEEN 300 AND 30000) AS n_apres_bornes,
       (SELECT count(*) FROM g) AS n_apres_outliers, (SELECT count(*) FROM g) AS n_final,
       (SELECT count(*) FROM g WHERE prix_m2_reference_12m IS NULL) AS n_sans_reference,
       (SELECT count(*) FROM g WHERE prix_m2_reference_12m IS NULL) / (SELECT count(*) FROM g) AS part_sans_reference
