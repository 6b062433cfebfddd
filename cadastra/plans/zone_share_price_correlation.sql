-- Correlation of the postal-code F/G share and price per m².
WITH j AS (SELECT g.prix_m2, z.zone_part_dpe_fg FROM (@@gold_rows@@) g JOIN (@@certificate_zone_share@@) z USING (code_postal))
SELECT count(*) AS n, CASE WHEN count(*) >= 2 AND var_pop(zone_part_dpe_fg) > 0 AND var_pop(prix_m2) > 0
                           THEN corr(zone_part_dpe_fg, prix_m2) END AS pearson
FROM j
