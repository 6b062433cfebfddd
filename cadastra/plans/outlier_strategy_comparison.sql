-- Five outlier rules on the same silver sales.
WITH p AS (SELECT *, valeur_fonciere / nullif(surface_bati, 0) AS prix_m2 FROM (@@silver_sales@@)),
b AS (SELECT * FROM p WHERE prix_m2 BETWEEN 300 AND 30000),
zq AS (SELECT code_commune, code_type_local, quantile_cont(prix_m2, 0.01) AS q01, quantile_cont(prix_m2, 0.99) AS q99
       FROM b GROUP BY ALL),
c AS (SELECT code_commune, code_type_local, median(prix_m2) AS mc, count(*) AS nc FROM b GROUP BY ALL),
d AS (SELECT code_departement, code_type_local, median(prix_m2) AS md FROM b GROUP BY ALL),
j AS (SELECT p.prix_m2, p.prix_m2 BETWEEN 300 AND 30000 AS inb, zq.q01, zq.q99,
             CASE WHEN c.nc >= 20 THEN c.mc ELSE d.md END AS ref
      FROM p LEFT JOIN zq USING (code_commune, code_type_local) LEFT JOIN c USING (code_commune, code_type_local)
      LEFT JOIN d USING (code_departement, code_type_local)),
e AS (
  SELECT 'aucune' AS strategy, prix_m2 FROM j
  UNION ALL SELECT 'bornes', prix_m2 FROM j WHERE inb
  UNION ALL SELECT 'quantiles', prix_m2 FROM j WHERE inb AND prix_m2 BETWEEN q01 AND q99
  UNION ALL SELECT 'bornes_ratio_025_4', prix_m2 FROM j WHERE inb AND (ref IS NULL OR prix_m2 / ref BETWEEN 0.25 AND 4)
  UNION ALL SELECT 'bornes_ratio_035_3', prix_m2 FROM j WHERE inb AND (ref IS NULL OR prix_m2 / ref BETWEEN 0.35 AND 3))
SELECT strategy, count(*) AS n_kept, 1 - count(*) / (SELECT count(*) FROM p) AS loss,
       quantile_cont(prix_m2, 0.5) AS median, quantile_cont(prix_m2, 0.01) AS p01, min(prix_m2) AS min,
       max(prix_m2) AS max
FROM e GROUP BY strategy
