-- Position of each valid subject's price per m² within its sector's p10-p90 range.
WITH s AS (SELECT *, @@place_key@@ AS name
           FROM (SELECT *, commune_norm AS nom FROM (@@subject_rows@@) WHERE reject_reason IS NULL)),
t AS (SELECT *, @@place_key@@ AS name FROM (SELECT *, nom_secteur AS nom FROM (@@sector_statistics@@))),
j AS (SELECT s.id, s.estimated_price / s.area_m2 AS prix_m2, t.p10, t.p90, t.median AS med
      FROM s JOIN t ON t.name = s.name AND t.code_type_local = s.type_code
      QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY starts_with(t.code_commune, s.departement) DESC,
                                 t.n_total DESC, t.code_commune) = 1)
SELECT id, prix_m2, p10, p90,
       CASE WHEN p90 <> p10 THEN least(97.0, greatest(3.0, 10 + 80 * (prix_m2 - p10) / (p90 - p10))) END AS position,
       CASE WHEN p90 <> p10 THEN least(97.0, greatest(3.0, 10 + 80 * (med - p10) / (p90 - p10))) END AS marker_median
FROM j
