-- F/G versus C/D discount by surface-gap bucket and by match quality (existing homes).
WITH i AS (SELECT * FROM (@@indexed_matched_sales@@) WHERE NOT est_vefa),
e AS (SELECT 'ecart' AS dimension, CASE WHEN dpe_ecart_surface < 0.02 THEN '<2%' WHEN dpe_ecart_surface < 0.05 THEN '2-5%'
                                        ELSE '5-10%' END AS value, dpe_classe, indice FROM i
      UNION ALL SELECT 'qualite', dpe_qualite_appariement, dpe_classe, indice FROM i)
SELECT dimension, value, count(*) FILTER (WHERE dpe_classe IN ('C', 'D')) AS n_cd,
       count(*) FILTER (WHERE dpe_classe IN ('F', 'G')) AS n_fg,
       median(indice) FILTER (WHERE dpe_classe IN ('C', 'D')) AS med_cd,
       median(indice) FILTER (WHERE dpe_classe IN ('F', 'G')) AS med_fg,
       median(indice) FILTER (WHERE dpe_classe IN ('F', 'G')) - median(indice) FILTER (WHERE dpe_classe IN ('C', 'D'))
         AS decote
FROM e GROUP BY dimension, value
