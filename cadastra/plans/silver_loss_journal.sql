-- Lines and sales left after each of the ten silver steps.
WITH l1 AS (
  SELECT DISTINCT * EXCLUDE (source_file) FROM deed_lines),
l2 AS (SELECT * FROM l1 WHERE nature_mutation IN ('Vente', 'Vente en l''état futur d''achèvement')),
l3 AS (SELECT * FROM l2 WHERE valeur_fonciere > 0),
f AS (@@silver_steps@@),
c AS (
  SELECT 0 AS step, (SELECT count(*) FROM deed_lines) AS n_lines,
         (SELECT count(DISTINCT id_mutation) FROM deed_lines) AS n_sales
  UNION ALL SELECT 1, (SELECT count(*) FROM l1), (SELECT count(DISTINCT id_mutation) FROM l1)
  UNION ALL SELECT 2, (SELECT count(*) FROM l2), (SELECT count(DISTINCT id_mutation) FROM l2)
  UNION ALL SELECT 3, (SELECT count(*) FROM l3), (SELECT count(DISTINCT id_mutation) FROM l3)
  UNION ALL SELECT 4, (SELECT sum(nb_logements) FROM f), (SELECT count(*) FROM f)
  UNION ALL SELECT 5, (SELECT count(*) FROM f), (SELECT count(*) FROM f)
  UNION ALL SELECT 6, (SELECT count(*) FROM f WHERE ok6), (SELECT count(*) FROM f WHERE ok6)
  UNION ALL SELECT 7, (SELECT count(*) FROM f WHERE ok7), (SELECT count(*) FROM f WHERE ok7)
  UNION ALL SELECT 8, (SELECT count(*) FROM f WHERE ok8), (SELECT count(*) FROM f WHERE ok8)
  UNION ALL SELECT 9, (SELECT count(*) FROM f WHERE ok9), (SELECT count(*) FROM f WHERE ok9))
SELECT CAST(step AS INT) AS step, CAST(n_lines AS BIGINT) AS n_lines, CAST(n_sales AS BIGINT) AS n_sales,
       n_lines / first_value(n_lines) OVER (ORDER BY step) AS share_lines,
       n_sales / first_value(n_sales) OVER (ORDER BY step) AS share_sales,
       1 - n_sales / lag(n_sales) OVER (ORDER BY step) AS loss_sales
FROM c
