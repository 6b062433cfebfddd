-- Market features of every commune and type at the latest month.
WITH g AS (@@gold_market_rows@@)
SELECT code_commune, code_type_local, max(prix_m2_median_commune_12m) AS prix_m2_median_commune_12m,
       max(nb_ventes_commune_12m) AS nb_ventes_commune_12m, max(prix_m2_median_dept_12m) AS prix_m2_median_dept_12m,
       max(prix_m2_median_local_12m) AS prix_m2_median_local_12m
FROM g WHERE mois_index = (SELECT max(mois_index) FROM g) GROUP BY ALL
