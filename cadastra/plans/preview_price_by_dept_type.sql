-- Preview statistics of gold by département x type and by year.
WITH g AS (@@gold_rows@@)
SELECT 'dep_type' AS grouping, code_departement, code_type_local, CAST(NULL AS INT) AS annee, count(*) AS n,
       quantile_cont(prix_m2, 0.1) AS p10, median(prix_m2) AS median, quantile_cont(prix_m2, 0.9) AS p90
FROM g GROUP BY code_departement, code_type_local
UNION ALL
SELECT 'annee', NULL, NULL, annee, count(*), quantile_cont(prix_m2, 0.1), median(prix_m2), quantile_cont(prix_m2, 0.9)
FROM g GROUP BY annee
