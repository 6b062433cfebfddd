-- Share of F/G certificates per postal code with at least 30 certificates.
WITH c AS (SELECT DISTINCT ON (numero_dpe) * FROM energy_certs)
SELECT code_postal_ban AS code_postal, CAST(count(*) AS INT) AS zone_nb_dpe,
       avg(CASE WHEN upper(trim(etiquette_dpe)) IN ('F', 'G') THEN 1.0 ELSE 0.0 END) AS zone_part_dpe_fg
FROM c WHERE upper(trim(etiquette_dpe)) IN ('A', 'B', 'C', 'D', 'E', 'F', 'G')
GROUP BY code_postal_ban HAVING count(*) >= 30
