-- Silver rows kept by the absolute and relative price rules, with price per m² and calendar.
WITH s AS (@@silver_sales@@),
p AS (
  SELECT *, valeur_fonciere / nullif(surface_bati, 0) AS prix_m2,
         CAST(year(date_mutation) AS INT) AS annee, CAST(month(date_mutation) AS INT) AS mois,
         CAST(quarter(date_mutation) AS INT) AS trimestre,
         CAST((year(date_mutation) - 2000) * 12 + month(date_mutation) AS INT) AS mois_index
  FROM s),
b AS (SELECT * FROM p WHERE prix_m2 BETWEEN 300 AND 30000),
c AS (SELECT code_commune, code_type_local, median(prix_m2) AS mc, count(*) AS nc
      FROM b GROUP BY ALL),
d AS (SELECT code_departement, code_type_local, median(prix_m2) AS md FROM b GROUP BY ALL),
r AS (
  SELECT b.*, CASE WHEN c.nc >= 20 THEN c.mc ELSE d.md END AS mediane_reference
  FROM b LEFT JOIN c USING (code_commune, code_type_local)
  LEFT JOIN d USING (code_departement, code_type_local))
SELECT * FROM r
WHERE mediane_reference IS NULL OR prix_m2 / mediane_reference BETWEEN 0.25 AND 4
