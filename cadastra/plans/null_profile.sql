-- Missing-value count and rate of every register column.
WITH d AS (SELECT * REPLACE (
             CAST(date_mutation AS VARCHAR) AS date_mutation, CAST(valeur_fonciere AS VARCHAR) AS valeur_fonciere,
             CAST(lot1_surface_carrez AS VARCHAR) AS lot1_surface_carrez, CAST(nombre_lots AS VARCHAR) AS nombre_lots,
             CAST(surface_reelle_bati AS VARCHAR) AS surface_reelle_bati,
             CAST(nombre_pieces_principales AS VARCHAR) AS nombre_pieces_principales,
             CAST(surface_terrain AS VARCHAR) AS surface_terrain, CAST(longitude AS VARCHAR) AS longitude,
             CAST(latitude AS VARCHAR) AS latitude) FROM deed_lines),
u AS (UNPIVOT d ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT column_name, (SELECT count(*) FROM deed_lines) - count(*) AS n_null,
       ((SELECT count(*) FROM deed_lines) - count(*)) / (SELECT count(*) FROM deed_lines) AS taux_null,
       (SELECT count(*) FROM deed_lines) AS n_rows
FROM u GROUP BY column_name
