-- Gold checks, one row per check.
WITH g AS (@@gold_market_rows@@),
s AS (SELECT count(*) AS rows, count(DISTINCT id_mutation) AS ids,
             avg(CASE WHEN prix_m2_reference_12m IS NULL THEN 1.0 ELSE 0.0 END) AS null_ref,
             count(DISTINCT code_departement) FILTER (WHERE code_departement IN ('75', '77', '78', '91', '92', '93', '94', '95')) AS deps,
             count(DISTINCT annee) FILTER (WHERE annee BETWEEN 2021 AND 2025) AS years,
             median(prix_m2) AS med,
             count(*) FILTER (WHERE NOT coalesce(prix_m2 BETWEEN 300 AND 30000, false)) AS f_range,
             count(*) FILTER (WHERE NOT coalesce(surface_bati >= 9, false)) AS f_surface,
             count(*) FILTER (WHERE surface_bati / nullif(nb_pieces, 0) < 8) AS f_rooms,
             count(*) FILTER (WHERE abs(valeur_fonciere / nullif(surface_bati, 0) - prix_m2) >= 0.01) AS f_recomputed,
             (SELECT count(DISTINCT id_mutation) FROM deed_lines) AS sales0
      FROM g)
SELECT 'rows_ge_1000' AS check_name, CASE WHEN rows > 1000 THEN 0 ELSE 1 END AS n_failing, rows > 1000 AS passed FROM s
UNION ALL SELECT 'id_unique', rows - ids, rows = ids FROM s
UNION ALL SELECT 'prix_m2_range', f_range, f_range = 0 FROM s
UNION ALL SELECT 'surface_min', f_surface, f_surface = 0 FROM s
UNION ALL SELECT 'reference_null_rate', CASE WHEN null_ref <= 0.02 THEN 0 ELSE 1 END, null_ref <= 0.02 FROM s
UNION ALL SELECT 'conservation', CASE WHEN rows / sales0 >= 0.40 THEN 0 ELSE 1 END, rows / sales0 >= 0.40 FROM s
UNION ALL SELECT 'departements_present', CASE WHEN deps = 8 THEN 0 ELSE 1 END, deps = 8 FROM s
UNION ALL SELECT 'vintages_present', CASE WHEN years = 5 THEN 0 ELSE 1 END, years = 5 FROM s
UNION ALL SELECT 'median_plausible', CASE WHEN med BETWEEN 1000 AND 20000 THEN 0 ELSE 1 END, med BETWEEN 1000 AND 20000 FROM s
UNION ALL SELECT 'rooms_coherent', f_rooms, f_rooms = 0 FROM s
UNION ALL SELECT 'prix_m2_recomputed', f_recomputed, f_recomputed = 0 FROM s
