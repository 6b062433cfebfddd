-- Annualised rate from the 2021-2022 peak quarter to the lowest quarter after it.
WITH s AS (SELECT * FROM (@@index_series_clean@@) WHERE source_type = type_bien),
k AS (SELECT DISTINCT dep, type_bien FROM s),
p AS (SELECT dep, type_bien, arg_max({'q': q_index, 'per': periode, 'v': valeur}, (valeur, -q_index)) AS pk
      FROM s WHERE substr(periode, 1, 4) IN ('2021', '2022') GROUP BY ALL),
t AS (SELECT s.dep, s.type_bien, any_value(p.pk) AS pk,
             arg_min({'q': q_index, 'per': periode, 'v': valeur}, (valeur, q_index)) AS tr
      FROM s JOIN p USING (dep, type_bien) WHERE s.q_index >= p.pk.q GROUP BY ALL)
SELECT k.dep, k.type_bien,
       CASE WHEN tr.q <> pk.q THEN round(pow(tr.v / pk.v, 4.0 / (tr.q - pk.q)) - 1, 4) END AS taux,
       CASE WHEN tr.q <> pk.q THEN replace(pk.per, 'Q', 'T') END AS de,
       CASE WHEN tr.q <> pk.q THEN replace(tr.per, 'Q', 'T') END AS a,
       CASE WHEN tr.q <> pk.q THEN pk.v END AS indice_de, CASE WHEN tr.q <> pk.q THEN tr.v END AS indice_a
FROM k LEFT JOIN t USING (dep, type_bien)
