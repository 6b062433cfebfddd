-- Rows, distinct keys, duplicate keys and exact repeats per table identifier.
SELECT 'deed_lines' AS table_name, 'id_mutation' AS key_column, count(*) AS n_rows,
       count(DISTINCT id_mutation) AS n_distinct, count(*) - count(DISTINCT id_mutation) AS n_duplicates,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM deed_lines)) AS n_exact_repeats FROM deed_lines
UNION ALL
SELECT 'energy_certs', 'numero_dpe', count(*), count(DISTINCT numero_dpe), count(*) - count(DISTINCT numero_dpe),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM energy_certs)) FROM energy_certs
UNION ALL
SELECT 'estimates', 'id', count(*), count(DISTINCT id), count(*) - count(DISTINCT id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM estimates)) FROM estimates
UNION ALL
SELECT 'bldg_groups', 'batiment_groupe_id', count(*), count(DISTINCT batiment_groupe_id),
       count(*) - count(DISTINCT batiment_groupe_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bldg_groups)) FROM bldg_groups
UNION ALL
SELECT 'tract_shapes', 'code_iris', count(*), count(DISTINCT code_iris), count(*) - count(DISTINCT code_iris),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tract_shapes)) FROM tract_shapes
