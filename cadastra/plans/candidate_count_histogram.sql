-- Compatible certificates per matched sale.
SELECT dpe_nb_candidats, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM (@@certificate_match@@) GROUP BY ALL
