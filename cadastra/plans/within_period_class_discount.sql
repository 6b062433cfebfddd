-- F/G versus C/D discount within each construction period (existing homes).
SELECT periode_construction, count(*) FILTER (WHERE dpe_classe IN ('C', 'D')) AS n_cd,
       count(*) FILTER (WHERE dpe_classe IN ('F', 'G')) AS n_fg,
       median(indice) FILTER (WHERE dpe_classe IN ('C', 'D')) AS med_cd,
       median(indice) FILTER (WHERE dpe_classe IN ('F', 'G')) AS med_fg,
       median(indice) FILTER (WHERE dpe_classe IN ('F', 'G')) - median(indice) FILTER (WHERE dpe_classe IN ('C', 'D'))
         AS decote
FROM (@@indexed_matched_sales@@) WHERE NOT est_vefa AND periode_construction IS NOT NULL
GROUP BY periode_construction
