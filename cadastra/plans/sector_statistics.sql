-- Per commune and type statistics of existing homes with yearly medians 2021-2025.
WITH g AS (SELECT * FROM (@@gold_rows@@) WHERE nature_mutation <> 'Vente en l''état futur d''achèvement'),
ly AS (SELECT max(annee) AS y FROM (@@gold_rows@@)),
yr AS (SELECT code_commune, code_type_local, annee, median(prix_m2) AS med, count(*) AS n FROM g GROUP BY ALL),
yp AS (SELECT code_commune, code_type_local,
              [max(med) FILTER (WHERE annee = 2021), max(med) FILTER (WHERE annee = 2022),
               max(med) FILTER (WHERE annee = 2023), max(med) FILTER (WHERE annee = 2024),
               max(med) FILTER (WHERE annee = 2025)] AS medianes_annuelles,
              [coalesce(max(n) FILTER (WHERE annee = 2021), 0), coalesce(max(n) FILTER (WHERE annee = 2022), 0),
               coalesce(max(n) FILTER (WHERE annee = 2023), 0), coalesce(max(n) FILTER (WHERE annee = 2024), 0),
               coalesce(max(n) FILTER (WHERE annee = 2025), 0)] AS volumes_annuels
       FROM yr GROUP BY ALL),
nm AS (SELECT code_commune, code_type_local, nom_commune, count(*) AS c FROM g GROUP BY ALL),
nmm AS (SELECT code_commune, code_type_local, arg_min(nom_commune, (-c, nom_commune)) AS nom_secteur
        FROM nm GROUP BY ALL),
a AS (
  SELECT g.code_commune, g.code_type_local, count(*) AS n_total,
         count(*) FILTER (WHERE annee = (SELECT y FROM ly)) AS n_last,
         quantile_cont(prix_m2, 0.5) FILTER (WHERE annee = (SELECT y FROM ly)) AS m_last,
         quantile_cont(prix_m2, 0.1) FILTER (WHERE annee = (SELECT y FROM ly)) AS p10_last,
         quantile_cont(prix_m2, 0.9) FILTER (WHERE annee = (SELECT y FROM ly)) AS p90_last,
         quantile_cont(prix_m2, 0.5) AS m_all, quantile_cont(prix_m2, 0.1) AS p10_all,
         quantile_cont(prix_m2, 0.9) AS p90_all
  FROM g GROUP BY ALL)
SELECT a.code_commune, a.code_type_local, nmm.nom_secteur,
       CASE WHEN n_last >= 10 THEN 'derniere_annee' ELSE 'toutes' END AS periode,
       CASE WHEN n_last >= 10 THEN m_last ELSE m_all END AS median,
       CASE WHEN n_last >= 10 THEN p10_last ELSE p10_all END AS p10,
       CASE WHEN n_last >= 10 THEN p90_last ELSE p90_all END AS p90,
       n_total, yp.medianes_annuelles, yp.volumes_annuels
FROM a JOIN nmm USING (code_commune, code_type_local) JOIN yp USING (code_commune, code_type_local)
