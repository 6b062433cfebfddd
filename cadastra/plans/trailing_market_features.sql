-- Leak-free trailing 12-month medians of monthly medians, by range self-join on the panel.
WITH g AS (@@gold_rows@@),
gc AS (SELECT *, CAST(round(CAST(latitude AS DECIMAL(38, 9)), 2) AS DOUBLE) AS clat,
                  CAST(round(CAST(longitude AS DECIMAL(38, 9)), 2) AS DOUBLE) AS clon FROM g),
pc AS (SELECT code_commune, code_type_local, mois_index, median(prix_m2) AS med, count(*) AS n
       FROM gc GROUP BY ALL),
pd AS (SELECT code_departement, code_type_local, mois_index, median(prix_m2) AS med, count(*) AS n
       FROM gc GROUP BY ALL),
pl AS (SELECT clat, clon, code_type_local, mois_index, median(prix_m2) AS med FROM gc GROUP BY ALL),
tc AS (SELECT a.code_commune, a.code_type_local, a.mois_index, median(b.med) AS m, sum(b.n) AS n
       FROM (SELECT DISTINCT code_commune, code_type_local, mois_index FROM gc) a
       LEFT JOIN pc b ON a.code_commune = b.code_commune AND a.code_type_local = b.code_type_local
        AND b.mois_index BETWEEN a.mois_index - 12 AND a.mois_index - 1
       GROUP BY ALL),
td AS (SELECT a.code_departement, a.code_type_local, a.mois_index, median(b.med) AS m, sum(b.n) AS n
       FROM (SELECT DISTINCT code_departement, code_type_local, mois_index FROM gc) a
       LEFT JOIN pd b ON a.code_departement = b.code_departement AND a.code_type_local = b.code_type_local
        AND b.mois_index BETWEEN a.mois_index - 12 AND a.mois_index - 1
       GROUP BY ALL),
tl AS (SELECT a.clat, a.clon, a.code_type_local, a.mois_index, median(b.med) AS m
       FROM (SELECT DISTINCT clat, clon, code_type_local, mois_index FROM gc) a
       LEFT JOIN pl b ON a.clat = b.clat AND a.clon = b.clon AND a.code_type_local = b.code_type_local
        AND b.mois_index BETWEEN a.mois_index - 12 AND a.mois_index - 1
       GROUP BY ALL)
SELECT gc.id_mutation, tc.m AS prix_m2_median_commune_12m,
       CAST(coalesce(tc.n, 0) AS BIGINT) AS nb_ventes_commune_12m,
       td.m AS prix_m2_median_dept_12m, CAST(coalesce(td.n, 0) AS BIGINT) AS nb_ventes_dept_12m,
       tl.m AS prix_m2_median_local_12m
FROM gc
LEFT JOIN tc USING (code_commune, code_type_local, mois_index)
LEFT JOIN td USING (code_departement, code_type_local, mois_index)
LEFT JOIN tl USING (clat, clon, code_type_local, mois_index)
