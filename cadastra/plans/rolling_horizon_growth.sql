-- Annualised growth over every k-year window of each own index series.
WITH s AS (SELECT * FROM (@@index_series_clean@@) WHERE source_type = type_bien),
w AS (SELECT a.dep, a.type_bien, k.k, a.periode AS start, a.q_index, pow(b.valeur / a.valeur, 1.0 / k.k) - 1 AS g
      FROM s a CROSS JOIN (VALUES (5), (10), (15)) k(k)
      JOIN s b ON b.dep = a.dep AND b.type_bien = a.type_bien AND b.q_index = a.q_index + 4 * k.k)
SELECT dep, type_bien, CAST(k AS INT) AS k, count(*) AS n_windows, avg(CASE WHEN g >= 0 THEN 1.0 ELSE 0.0 END) AS share_ge,
       CASE WHEN count(*) FILTER (WHERE CAST(substr(start, 1, 4) AS INT) >= 2010) >= 12
            THEN avg(CASE WHEN g >= 0 THEN 1.0 ELSE 0.0 END) FILTER (WHERE CAST(substr(start, 1, 4) AS INT) >= 2010)
       END AS share_ge_since_2010,
       arg_min(g, (g, q_index)) AS worst_g, arg_min(start, (g, q_index)) AS worst_start,
       arg_max(g, (g, q_index)) AS best_g, arg_max(start, (g, q_index)) AS best_start
FROM w GROUP BY dep, type_bien, k
