-- Sales per type on each subject's parcel and the absent-type alert.
WITH l AS (@@subject_parcel_lookup@@),
s AS (SELECT id, type_code FROM (@@subject_rows@@)),
c AS (SELECT id_parcelle, count(*) FILTER (WHERE code_type_local = '1') AS n_maisons,
             count(*) FILTER (WHERE code_type_local = '2') AS n_appartements FROM (@@gold_rows@@) GROUP BY ALL)
SELECT id, coalesce(n_maisons, 0) AS n_maisons, coalesce(n_appartements, 0) AS n_appartements,
       (CASE WHEN type_code = '1' THEN coalesce(n_maisons, 0) ELSE coalesce(n_appartements, 0) END) = 0
       AND (CASE WHEN type_code = '1' THEN coalesce(n_appartements, 0) ELSE coalesce(n_maisons, 0) END) >= 3 AS alerte
FROM l JOIN s USING (id) LEFT JOIN c USING (id_parcelle)
