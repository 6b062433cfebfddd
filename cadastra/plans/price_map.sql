-- Commune price map per type and segment: the last year when it has 10 sales, else all years.
WITH g AS (@@gold_rows@@),
ly AS (SELECT max(annee) AS y FROM g),
e AS (
  SELECT code_type_local, 'tous' AS segment, * EXCLUDE (code_type_local) FROM g
  UNION ALL
  SELECT code_type_local, CASE WHEN nature_mutation = 'Vente en l''état futur d''achèvement' THEN 'neuf'
                               ELSE 'ancien' END, * EXCLUDE (code_type_local) FROM g),
nm AS (SELECT code_type_local, segment, code_commune, nom_commune, count(*) AS c FROM e GROUP BY ALL),
nmm AS (SELECT code_type_local, segment, code_commune, arg_min(nom_commune, (-c, nom_commune)) AS nom_commune
        FROM nm GROUP BY ALL),
a AS (
  SELECT code_type_local, segment, code_commune, min(code_departement) AS code_departement,
         count(*) AS n_all, count(*) FILTER (WHERE annee = (SELECT y FROM ly)) AS n_last,
         quantile_cont(prix_m2, 0.25) AS q1a, quantile_cont(prix_m2, 0.5) AS q2a, quantile_cont(prix_m2, 0.75) AS q3a,
         quantile_cont(prix_m2, 0.25) FILTER (WHERE annee = (SELECT y FROM ly)) AS q1l,
         quantile_cont(prix_m2, 0.5) FILTER (WHERE annee = (SELECT y FROM ly)) AS q2l,
         quantile_cont(prix_m2, 0.75) FILTER (WHERE annee = (SELECT y FROM ly)) AS q3l,
         median(latitude) AS lata, median(latitude) FILTER (WHERE annee = (SELECT y FROM ly)) AS latl,
         median(longitude) AS lona, median(longitude) FILTER (WHERE annee = (SELECT y FROM ly)) AS lonl
  FROM e GROUP BY ALL)
SELECT a.code_type_local, a.segment, a.code_commune, nmm.nom_commune, code_departement,
       CASE WHEN n_last >= 10 THEN n_last ELSE n_all END AS n_transactions,
       CASE WHEN n_last >= 10 THEN q1l ELSE q1a END AS prix_m2_q1,
       CASE WHEN n_last >= 10 THEN q2l ELSE q2a END AS prix_m2_median,
       CASE WHEN n_last >= 10 THEN q3l ELSE q3a END AS prix_m2_q3,
       CASE WHEN n_last >= 10 THEN latl ELSE lata END AS lat,
       CASE WHEN n_last >= 10 THEN lonl ELSE lona END AS lon,
       CASE WHEN n_last >= 10 THEN CAST((SELECT y FROM ly) AS VARCHAR)
            ELSE '2021-' || CAST((SELECT y FROM ly) AS VARCHAR) END AS periode
FROM a JOIN nmm USING (code_type_local, segment, code_commune)
WHERE CASE WHEN n_last >= 10 THEN n_last ELSE n_all END >= 5
