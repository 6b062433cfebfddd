-- Out-of-bounds coordinates of located single-dwelling sales, per commune.
WITH f AS (@@silver_steps@@),
o AS (SELECT * FROM f WHERE ok8 AND NOT (latitude BETWEEN 41 AND 51.5 AND longitude BETWEEN -5.5 AND 9.8))
SELECT code_departement, code_commune, count(*) AS n_out,
       count(*) FILTER (WHERE longitude BETWEEN 41 AND 51.5 AND latitude BETWEEN -5.5 AND 9.8) AS n_swap_valid,
       min(latitude) AS lat_min, max(latitude) AS lat_max, min(longitude) AS lon_min, max(longitude) AS lon_max
FROM o GROUP BY ALL
