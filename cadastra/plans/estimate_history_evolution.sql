-- First and last estimate of each user's property, change and cause.
WITH e AS (
  SELECT *, concat_ws('|', lower(trim(commune)), lower(property_type), CAST(area_m2 AS VARCHAR),
                      coalesce(CAST(rooms AS VARCHAR), '')) AS property_key,
         TRY(json_extract_string(resultat, '$.version_modele')) AS version,
         TRY(json_extract_string(resultat, '$.mois_marche')) AS mois
  FROM (SELECT DISTINCT ON (id) * FROM estimates)),
a AS (
  SELECT user_id, property_key, count(*) AS n_estimates,
         arg_min({'id': id, 'p': estimated_price, 'd': dpe_classe, 'y': annee_construction, 'v': version, 'm': mois},
                 (created_at, id)) AS f,
         arg_max({'id': id, 'p': estimated_price, 'd': dpe_classe, 'y': annee_construction, 'v': version, 'm': mois},
                 (created_at, id)) AS l
  FROM e GROUP BY ALL)
SELECT user_id, property_key, n_estimates, f.id AS first_id, l.id AS last_id, f.p AS first_price, l.p AS last_price,
       CASE WHEN n_estimates > 1 AND f.p <> 0 THEN 100 * (l.p - f.p) / f.p END AS evolution_pct,
       CASE WHEN n_estimates = 1 THEN NULL
            WHEN f.d IS DISTINCT FROM l.d OR f.y IS DISTINCT FROM l.y THEN 'saisie'
            WHEN f.v IS DISTINCT FROM l.v THEN 'modele'
            WHEN f.m IS DISTINCT FROM l.m THEN 'marche' ELSE 'recalcul' END AS cause
FROM a
