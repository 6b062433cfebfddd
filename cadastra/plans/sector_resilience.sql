-- Growth first -> last yearly median of the largest sectors, overall and per département.
WITH s AS (@@sector_statistics@@),
dep AS (SELECT code_commune, code_type_local, min(code_departement) AS code_departement
        FROM (@@gold_rows@@) WHERE nature_mutation <> 'Vente en l''état futur d''achèvement' GROUP BY ALL),
y AS (SELECT code_commune, code_type_local, 2020 + i AS annee, medianes_annuelles[i] AS m
      FROM s, range(1, 6) t(i) WHERE medianes_annuelles[i] IS NOT NULL),
g AS (SELECT code_commune, code_type_local, arg_max(m, annee) / arg_min(m, annee) - 1 AS growth
      FROM y GROUP BY ALL HAVING count(*) >= 2),
b AS (SELECT s.code_commune, s.code_type_local, s.n_total, g.growth, dep.code_departement
      FROM s JOIN g USING (code_commune, code_type_local) JOIN dep USING (code_commune, code_type_local)),
r AS (SELECT 'ALL' AS scope, *, row_number() OVER (ORDER BY n_total DESC, code_commune, code_type_local) AS rk FROM b
      UNION ALL
      SELECT code_departement, *, row_number() OVER (PARTITION BY code_departement
                                                     ORDER BY n_total DESC, code_commune, code_type_local) FROM b)
SELECT scope, CAST(rk AS INT) AS rank, code_commune, code_type_local, n_total, growth FROM r
WHERE (scope = 'ALL' AND rk <= 25) OR (scope <> 'ALL' AND rk <= 15)
