-- Median price index by energy class and its gap to class D.
WITH g AS (@@gold_market_rows@@),
i AS (SELECT m.dpe_classe, 100 * g.prix_m2 / g.prix_m2_reference_12m AS indice
      FROM g JOIN (@@certificate_match@@) m USING (id_mutation) WHERE g.prix_m2_reference_12m > 0),
c AS (SELECT dpe_classe, count(*) AS n, median(indice) AS indice_median FROM i GROUP BY ALL)
SELECT *, indice_median - (SELECT indice_median FROM c WHERE dpe_classe = 'D') AS ecart_vs_d FROM c
