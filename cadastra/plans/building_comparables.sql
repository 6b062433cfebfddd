-- Latest six sales of each subject's building and type, indexed to today's market.
WITH g AS (@@gold_market_rows@@),
s AS (SELECT l.id, l.id_parcelle, r.type_code FROM (@@subject_parcel_lookup@@) l JOIN (@@subject_rows@@) r USING (id)),
lm AS (SELECT code_commune, code_type_local, prix_reference FROM (@@latest_market_row@@)),
c AS (SELECT id_parcelle, code_type_local, id_mutation, date_mutation, surface_bati, prix_m2, prix_m2_reference_12m,
             mois_index FROM g WHERE prix_m2_reference_12m > 0),
n AS (SELECT id_parcelle, code_type_local,
             count(*) FILTER (WHERE mois_index > (SELECT max(mois_index) FROM g) - 24) AS nb_recent
      FROM c GROUP BY ALL),
j AS (SELECT s.id, c.*, lm.prix_reference,
             row_number() OVER (PARTITION BY s.id ORDER BY c.mois_index DESC, c.date_mutation DESC,
                                c.id_mutation DESC) AS rk
      FROM s JOIN c ON c.id_parcelle = s.id_parcelle AND c.code_type_local = s.type_code
      LEFT JOIN lm ON lm.code_commune = substr(s.id_parcelle, 1, 5) AND lm.code_type_local = s.type_code)
SELECT j.id, CAST(rk AS INT) AS rank, id_mutation, date_mutation, surface_bati, prix_m2,
       round(prix_m2 / prix_m2_reference_12m * prix_reference) AS prix_m2_aujourdhui, n.nb_recent
FROM j JOIN n USING (id_parcelle, code_type_local) WHERE rk <= 6
