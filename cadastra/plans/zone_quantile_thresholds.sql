-- Per commune and type 1 %/99 % price thresholds, method and busiest rank.
WITH b AS (SELECT code_commune, code_type_local, valeur_fonciere / nullif(surface_bati, 0) AS prix_m2
           FROM (@@silver_sales@@)),
a AS (SELECT code_commune, code_type_local, count(*) AS n, quantile_cont(prix_m2, 0.01) AS q01,
             quantile_cont(prix_m2, 0.99) AS q99
      FROM b WHERE prix_m2 BETWEEN 300 AND 30000 GROUP BY ALL)
SELECT *, CASE WHEN n >= 20 THEN 'commune' ELSE 'departement' END AS methode,
       CAST(row_number() OVER (ORDER BY n DESC, code_commune, code_type_local) AS INT) AS rank_by_n
FROM a
