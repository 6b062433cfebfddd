-- Latest trailing market row per commune and type, with département fallback.
WITH g AS (@@gold_market_rows@@),
c AS (SELECT code_commune, code_type_local, min(code_departement) AS code_departement,
             arg_max({'m': mois_index, 'p': prix_m2_median_commune_12m, 'n': nb_ventes_commune_12m},
                     (mois_index, id_mutation)) FILTER (WHERE prix_m2_median_commune_12m IS NOT NULL) AS c
      FROM g GROUP BY ALL),
d AS (SELECT code_departement, code_type_local,
             arg_max(prix_m2_median_dept_12m, (mois_index, id_mutation))
               FILTER (WHERE prix_m2_median_dept_12m IS NOT NULL) AS dm
      FROM g GROUP BY ALL)
SELECT code_commune, code_type_local, CAST(c.m AS INT) AS commune_mois_index, c.p AS prix_m2_median_commune_12m,
       c.n AS nb_ventes_commune_12m, d.dm AS prix_m2_median_dept_12m,
       CASE WHEN coalesce(c.n >= 5, false) THEN c.p ELSE d.dm END AS prix_reference,
       CASE WHEN coalesce(c.n >= 5, false) THEN 'commune' ELSE 'departement' END AS source
FROM c LEFT JOIN d USING (code_departement, code_type_local)
