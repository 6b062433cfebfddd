-- Previous sale of the same dwelling by a theta self-join and arg_max.
WITH g AS (@@gold_market_rows@@),
p AS (
  SELECT a.id_mutation, a.mois_index AS m, a.prix_m2_reference_12m AS ref, b.id_mutation AS hid,
         b.mois_index AS hm, b.prix_m2 / b.prix_m2_reference_12m AS ratio
  FROM g a JOIN g b ON b.id_parcelle = a.id_parcelle AND b.code_type_local = a.code_type_local
   AND b.mois_index < a.mois_index AND b.prix_m2_reference_12m > 0
   AND abs(b.surface_bati - a.surface_bati) <= 0.10 * a.surface_bati
   AND ((a.lot1_numero IS NOT NULL AND b.lot1_numero = a.lot1_numero)
        OR (a.code_type_local = '1' AND a.lot1_numero IS NULL AND b.lot1_numero IS NULL))
  WHERE a.id_parcelle IS NOT NULL)
SELECT id_mutation, arg_max(hid, (hm, hid)) AS id_mutation_precedente,
       arg_max(ratio, (hm, hid)) * any_value(ref) AS prix_m2_precedent_indexe,
       CAST(any_value(m) - max(hm) AS BIGINT) AS mois_depuis_vente_precedente
FROM p GROUP BY id_mutation
