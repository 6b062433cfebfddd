-- Monthly median per département, type and segment with at least five sales.
WITH g AS (@@gold_rows@@),
e AS (
  SELECT code_departement, code_type_local, 'tous' AS segment, annee, mois, mois_index, prix_m2 FROM g
  UNION ALL
  SELECT code_departement, code_type_local,
         CASE WHEN nature_mutation = 'Vente en l''état futur d''achèvement' THEN 'neuf' ELSE 'ancien' END,
         annee, mois, mois_index, prix_m2 FROM g)
SELECT code_departement, code_type_local, segment, annee, mois, mois_index, median(prix_m2) AS prix_m2_median,
       count(*) AS n_transactions
FROM e GROUP BY ALL HAVING count(*) >= 5
