-- Relative surface gap of matched certificates.
SELECT CASE WHEN dpe_ecart_surface < 0.01 THEN '0-1%' WHEN dpe_ecart_surface < 0.02 THEN '1-2%'
            WHEN dpe_ecart_surface < 0.05 THEN '2-5%' WHEN dpe_ecart_surface <= 0.10 THEN '5-10%' END AS bucket,
       count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM (@@certificate_match@@) GROUP BY ALL
