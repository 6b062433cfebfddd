-- Market by city district: quantiles per district, type and year, and spread between districts.
WITH g AS (SELECT f.*, g.prix_m2_reference_12m FROM (@@reference_price_with_fallback@@) f
           JOIN (@@gold_market_rows@@) g USING (id_mutation) WHERE f.arrondissement IS NOT NULL),
a AS (SELECT ville, arrondissement, code_type_local, annee, count(*) AS n, quantile_cont(prix_m2, 0.25) AS p25,
             median(prix_m2) AS median, quantile_cont(prix_m2, 0.75) AS p75,
             avg(CASE WHEN g.prix_m2_reference_12m IS NOT NULL THEN 1.0 ELSE 0.0 END) AS share_with_reference
      FROM (SELECT g.*, m.code_type_local, m.annee, m.prix_m2 FROM g JOIN (@@gold_rows@@) m USING (id_mutation)) g
      GROUP BY ville, arrondissement, code_type_local, annee)
SELECT ville, arrondissement, code_type_local, annee, n, p25, median, p75,
       max(median) OVER (PARTITION BY ville, code_type_local, annee)
         / min(median) OVER (PARTITION BY ville, code_type_local, annee) AS facteur_max_min, share_with_reference
FROM a
