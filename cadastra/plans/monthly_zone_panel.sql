-- Monthly median price per m² and count by commune and type.
SELECT code_commune, code_type_local, mois_index, median(prix_m2) AS med, count(*) AS n
FROM (@@gold_rows@@) GROUP BY ALL
