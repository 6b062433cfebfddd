-- One zone indicator per postal code and the certificate coverage of its sales.
SELECT code_postal, max(zone_part_dpe_fg) AS zone_part_dpe_fg, max(zone_nb_dpe) AS zone_nb_dpe, count(*) AS n_sales,
       avg(CASE WHEN dpe_classe IS NOT NULL THEN 1.0 ELSE 0.0 END) AS couverture_dpe
FROM (@@certificate_attached_rows@@) GROUP BY code_postal
