-- Quarterly index series per département and type with the other type as fallback.
WITH p AS (SELECT dep, type_bien, periode, TRY_CAST(trim(obs_value) AS DOUBLE) AS valeur FROM index_obs),
v AS (SELECT * FROM p WHERE valeur IS NOT NULL),
have AS (SELECT DISTINCT dep, type_bien FROM index_obs),
req AS (SELECT d.dep, t.type_bien FROM (SELECT DISTINCT dep FROM index_obs) d,
        (VALUES ('appartement'), ('maison')) t(type_bien)),
src AS (SELECT r.dep, r.type_bien,
               CASE WHEN h.dep IS NOT NULL THEN r.type_bien
                    WHEN r.type_bien = 'maison' THEN 'appartement' ELSE 'maison' END AS source_type
        FROM req r LEFT JOIN have h ON h.dep = r.dep AND h.type_bien = r.type_bien)
SELECT s.dep, s.type_bien, v.periode,
       CAST(CAST(substr(v.periode, 1, 4) AS INT) * 4 + CAST(right(v.periode, 1) AS INT) - 1 AS INT) AS q_index,
       v.valeur, s.source_type
FROM src s JOIN v ON v.dep = s.dep AND v.type_bien = s.source_type
