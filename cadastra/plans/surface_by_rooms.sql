-- Median, minimum and maximum built surface per type and room count.
SELECT code_type_local, nb_pieces, count(*) AS n, median(surface_bati) AS surface_median,
       min(surface_bati) AS surface_min, max(surface_bati) AS surface_max
FROM (@@silver_sales@@) WHERE nb_pieces IS NOT NULL GROUP BY ALL
