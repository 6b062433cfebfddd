-- One display label per normalised commune name, sorted.
WITH g AS (SELECT trim(regexp_replace(strip_accents(lower(nom_commune)), '[^a-z0-9]+', ' ', 'g')) AS nom_norm, nom_commune
           FROM (@@gold_rows@@)),
c AS (SELECT nom_norm, nom_commune, count(*) AS n FROM g GROUP BY ALL)
SELECT nom_norm, arg_min(nom_commune, (-n, nom_commune)) AS label, sum(n) AS n_sales FROM c GROUP BY nom_norm
ORDER BY nom_norm
