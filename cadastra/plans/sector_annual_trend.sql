-- Annualised trend between each sector's first and last yearly median.
WITH s AS (@@sector_statistics@@),
y AS (SELECT code_commune, code_type_local, 2020 + i AS annee, medianes_annuelles[i] AS m
      FROM s, range(1, 6) t(i) WHERE medianes_annuelles[i] IS NOT NULL)
SELECT code_commune, code_type_local, CAST(min(annee) AS INT) AS first_year, CAST(max(annee) AS INT) AS last_year,
       pow(arg_max(m, annee) / arg_min(m, annee), 1.0 / (max(annee) - min(annee))) - 1 AS trend
FROM y GROUP BY ALL HAVING count(*) >= 2
