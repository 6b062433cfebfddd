-- Past sale prices of each sector brought to its latest yearly median.
WITH g AS (SELECT * FROM (@@gold_rows@@) WHERE nature_mutation <> 'Vente en l''état futur d''achèvement'),
y AS (SELECT code_commune, code_type_local, annee, median(prix_m2) AS m FROM g GROUP BY ALL),
fl AS (SELECT code_commune, code_type_local, min(annee) AS fy, max(annee) AS ly, arg_max(m, annee) AS m_last
       FROM y GROUP BY ALL),
r AS (SELECT g.code_commune, g.code_type_local, g.prix_m2 * fl.m_last / y.m AS v
      FROM g JOIN fl USING (code_commune, code_type_local)
      JOIN y ON y.code_commune = g.code_commune AND y.code_type_local = g.code_type_local
        AND y.annee = least(greatest(g.annee, fl.fy), fl.ly))
SELECT code_commune, code_type_local, count(*) AS n, median(v) AS median_rebase,
       round(median(v) / 100) * 100 AS valeur_rebase
FROM r GROUP BY ALL
