-- Latest simulation of each kind across the estimates of a property.
WITH e AS (
  SELECT id, user_id, concat_ws('|', lower(trim(commune)), lower(property_type), CAST(area_m2 AS VARCHAR),
                                coalesce(CAST(rooms AS VARCHAR), '')) AS property_key,
         TRY(CAST(simulations AS JSON)) AS j
  FROM (SELECT DISTINCT ON (id) * FROM estimates)),
k AS (SELECT id, user_id, property_key, unnest(json_keys(j)) AS kind, j FROM e WHERE json_type(j) = 'OBJECT'),
v AS (SELECT id, user_id, property_key, kind,
             TRY_CAST(json_extract_string(j, '$."' || kind || '".date') AS TIMESTAMP) AS d,
             TRY_CAST(json_extract(j, '$."' || kind || '".valeur') AS DOUBLE) AS valeur FROM k)
SELECT user_id, property_key, kind, arg_max({'d': d, 'v': valeur, 'i': id}, (d, id)).d AS sim_date,
       arg_max({'d': d, 'v': valeur, 'i': id}, (d, id)).v AS valeur,
       arg_max({'d': d, 'v': valeur, 'i': id}, (d, id)).i AS source_id
FROM v GROUP BY ALL
