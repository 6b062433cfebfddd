-- Older feed: typed, region-filtered, de-duplicated, numbered sales.
WITH t AS (
  SELECT trim(regexp_replace(concat_ws(' ', nullif(trim(no_voie), ''), nullif(trim(btq), ''),
                nullif(trim(type_de_voie), ''), nullif(trim(voie), ''), nullif(trim(code_postal), ''),
                nullif(trim(commune), '')), '\s+', ' ', 'g')) AS adresse,
         trim(code_postal) AS code_postal, commune, type_local,
         TRY_CAST(replace(trim(surface_reelle_bati), ',', '.') AS DOUBLE) AS surface,
         TRY_CAST(replace(trim(valeur_fonciere), ',', '.') AS DOUBLE) AS valeur_fonciere,
         TRY_STRPTIME(trim(date_mutation), '%d/%m/%Y')::DATE AS date_mutation
  FROM legacy_deeds),
k AS (SELECT * FROM t WHERE valeur_fonciere > 0 AND surface > 0 AND regexp_full_match(code_postal, '\d{5}')
        AND substr(code_postal, 1, 2) IN ('75', '77', '78', '91', '92', '93', '94', '95')),
d AS (SELECT adresse, date_mutation, valeur_fonciere,
             arg_min({'s': surface, 't': type_local, 'c': code_postal, 'm': commune},
                     (surface, type_local, code_postal, commune)) AS r
      FROM k GROUP BY ALL)
SELECT row_number() OVER (ORDER BY date_mutation, adresse, valeur_fonciere, r.s) AS row_id, adresse,
       r.c AS code_postal, r.m AS commune, r.t AS type_local, r.s AS surface, valeur_fonciere, date_mutation,
       round(valeur_fonciere / r.s, 2) AS prix_m2
FROM d
