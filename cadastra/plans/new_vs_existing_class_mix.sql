-- Class mix and price index of new-build versus existing sales.
WITH i AS (SELECT CASE WHEN est_vefa THEN 'neuf' ELSE 'ancien' END AS marche, dpe_classe, indice
           FROM (@@indexed_matched_sales@@)),
c AS (SELECT marche, dpe_classe, count(*) AS n, median(indice) AS indice_median FROM i GROUP BY marche, dpe_classe)
SELECT marche, dpe_classe, n, n / sum(n) OVER (PARTITION BY marche) AS share_in_market, indice_median FROM c
