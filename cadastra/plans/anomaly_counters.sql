-- One-pass anomaly counts over the raw register lines.
SELECT count(*) AS n_lines,
       count(*) FILTER (WHERE valeur_fonciere IS NULL) AS n_price_null,
       count(*) FILTER (WHERE valeur_fonciere <= 1) AS n_price_le_1,
       count(*) FILTER (WHERE code_type_local IN ('1', '2') AND surface_reelle_bati = 0) AS n_surface_zero,
       count(*) FILTER (WHERE nombre_pieces_principales >= surface_reelle_bati AND surface_reelle_bati > 0)
         AS n_rooms_ge_surface,
       count(*) FILTER (WHERE longitude IS NULL OR latitude IS NULL) AS n_no_coords,
       count(*) FILTER (WHERE code_commune IS NULL) AS n_no_commune,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM deed_lines))
         AS n_exact_repeats
FROM deed_lines
