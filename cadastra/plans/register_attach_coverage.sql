-- Share of gold sales whose parcel has register attributes, per département and overall.
WITH g AS (@@gold_rows@@),
r AS (SELECT DISTINCT parcelle_id AS id_parcelle FROM bldg_links),
j AS (SELECT g.code_departement, r.id_parcelle IS NOT NULL AS hit FROM g LEFT JOIN r USING (id_parcelle))
SELECT code_departement, count(*) AS n_sales, count(*) FILTER (WHERE hit) AS n_attached,
       count(*) FILTER (WHERE hit) / count(*) AS share FROM j GROUP BY code_departement
UNION ALL
SELECT 'ALL', count(*), count(*) FILTER (WHERE hit), count(*) FILTER (WHERE hit) / count(*) FROM j
