-- Matched gold sales with a positive reference price and their price index.
WITH g AS (@@gold_market_rows@@), a AS (@@certificate_attached_rows@@)
SELECT a.*, 100 * g.prix_m2 / g.prix_m2_reference_12m AS indice,
       g.nature_mutation = 'Vente en l''état futur d''achèvement' AS est_vefa
FROM a JOIN g USING (id_mutation) WHERE a.dpe_classe IS NOT NULL AND g.prix_m2_reference_12m > 0
