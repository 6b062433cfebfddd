-- The ten most extreme sales below and above the absolute price-per-m² bounds.
WITH p AS (SELECT id_mutation, valeur_fonciere, surface_bati, valeur_fonciere / nullif(surface_bati, 0) AS prix_m2
           FROM (@@silver_sales@@)),
s AS (SELECT *, CASE WHEN prix_m2 < 300 THEN 'low' WHEN prix_m2 > 30000 THEN 'high' END AS side FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY side ORDER BY CASE WHEN side = 'low' THEN prix_m2 ELSE -prix_m2 END,
                                   id_mutation) AS rk,
             count(*) OVER (PARTITION BY side) AS n_side
      FROM s WHERE side IS NOT NULL)
SELECT side, CAST(rk AS INT) AS rank, id_mutation, prix_m2, valeur_fonciere, surface_bati, n_side FROM r WHERE rk <= 10
