-- Unit types of the priced sales without any house or flat line.
WITH l3 AS (
  SELECT * FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM deed_lines)
  WHERE nature_mutation IN ('Vente', 'Vente en l''état futur d''achèvement') AND valeur_fonciere > 0),
lost AS (SELECT id_mutation FROM l3 GROUP BY id_mutation HAVING count(*) FILTER (WHERE code_type_local IN ('1', '2')) = 0)
SELECT coalesce(type_local, 'terrain') AS type_local, count(DISTINCT id_mutation) AS n_sales,
       count(DISTINCT id_mutation) / (SELECT count(DISTINCT id_mutation) FROM l3) AS share
FROM l3 WHERE id_mutation IN (SELECT id_mutation FROM lost) GROUP BY 1
