-- Gold sales removed by the model-side ratio filter, per split and département, by reason.
WITH g AS (SELECT *, prix_m2 / prix_m2_reference_12m AS ratio, (SELECT max(mois_index) FROM (@@gold_rows@@)) - mois_index AS age
           FROM (@@gold_market_rows@@)),
c AS (SELECT CASE WHEN age <= 2 THEN 'test' WHEN age <= 5 THEN 'validation' ELSE 'train' END AS split, code_departement, count(*) AS n_ventes,
             count(*) FILTER (WHERE prix_m2_reference_12m IS NULL OR prix_m2_reference_12m <= 0) AS n_sans_reference,
             count(*) FILTER (WHERE prix_m2_reference_12m > 0 AND ratio < 0.40) AS n_trop_bas,
             count(*) FILTER (WHERE prix_m2_reference_12m > 0 AND ratio > 2.50) AS n_trop_haut
      FROM g GROUP BY ALL)
SELECT *, (n_sans_reference + n_trop_bas + n_trop_haut) / n_ventes AS part_retiree FROM c
