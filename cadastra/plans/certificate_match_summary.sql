-- Coverage of the certificate match.
WITH a AS (@@certificate_attached_rows@@), t AS (SELECT count(*) AS n FROM a)
SELECT 'total' AS dimension, 'all' AS value, count(*) AS n, count(*) / (SELECT n FROM t) AS share FROM a
UNION ALL SELECT 'matched', 'all', count(*) FILTER (WHERE numero_dpe IS NOT NULL),
                 count(*) FILTER (WHERE numero_dpe IS NOT NULL) / (SELECT n FROM t) FROM a
UNION ALL SELECT 'qualite', 'exacte', count(*) FILTER (WHERE dpe_qualite_appariement = 'exacte'),
                 count(*) FILTER (WHERE dpe_qualite_appariement = 'exacte') / (SELECT n FROM t) FROM a
UNION ALL SELECT 'qualite', 'probable', count(*) FILTER (WHERE dpe_qualite_appariement = 'probable'),
                 count(*) FILTER (WHERE dpe_qualite_appariement = 'probable') / (SELECT n FROM t) FROM a
UNION ALL SELECT 'zone', 'with_share', count(*) FILTER (WHERE zone_part_dpe_fg IS NOT NULL),
                 count(*) FILTER (WHERE zone_part_dpe_fg IS NOT NULL) / (SELECT n FROM t) FROM a
UNION ALL SELECT 'type', code_type_local, count(*) FILTER (WHERE numero_dpe IS NOT NULL),
                 count(*) FILTER (WHERE numero_dpe IS NOT NULL) / count(*) FROM a GROUP BY code_type_local
