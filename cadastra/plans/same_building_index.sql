-- Same-building index by a plain range self-join over gold sales.
WITH g AS (@@gold_market_rows@@)
SELECT a.id_mutation, CAST(count(b.id_mutation) AS BIGINT) AS nb_ventes_immeuble,
       median(b.prix_m2 / b.prix_m2_reference_12m) * a.prix_m2_reference_12m AS prix_m2_immeuble_indexe
FROM g a
LEFT JOIN g b ON a.id_parcelle IS NOT NULL AND b.id_parcelle = a.id_parcelle
  AND b.code_type_local = a.code_type_local
  AND b.mois_index BETWEEN a.mois_index - 24 AND a.mois_index - 1 AND b.prix_m2_reference_12m > 0
GROUP BY a.id_mutation, a.prix_m2_reference_12m
