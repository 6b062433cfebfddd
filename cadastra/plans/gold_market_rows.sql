-- Gold rows with trailing features and the reference price with its fallback.
WITH g AS (@@gold_rows@@),
t AS (@@trailing_market_features@@)
SELECT g.*, t.prix_m2_median_commune_12m, t.nb_ventes_commune_12m, t.prix_m2_median_dept_12m,
       t.nb_ventes_dept_12m, t.prix_m2_median_local_12m,
       CASE WHEN t.nb_ventes_commune_12m >= 5 THEN t.prix_m2_median_commune_12m
            ELSE t.prix_m2_median_dept_12m END AS prix_m2_reference_12m
FROM g JOIN t USING (id_mutation)
