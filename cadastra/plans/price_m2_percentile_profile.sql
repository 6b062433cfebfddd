-- Distribution of price per m² per département over silver sales.
WITH p AS (SELECT code_departement, valeur_fonciere / nullif(surface_bati, 0) AS prix_m2 FROM (@@silver_sales@@))
SELECT code_departement, count(prix_m2) AS n, min(prix_m2) AS min,
       quantile_cont(prix_m2, 0.001) AS p001, quantile_cont(prix_m2, 0.01) AS p01,
       quantile_cont(prix_m2, 0.5) AS p50, quantile_cont(prix_m2, 0.99) AS p99,
       quantile_cont(prix_m2, 0.999) AS p999, max(prix_m2) AS max
FROM p GROUP BY code_departement
