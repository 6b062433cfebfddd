-- Postal codes per département present in the silver sales.
SELECT code_departement, list_sort(list(DISTINCT code_postal) FILTER (WHERE code_postal IS NOT NULL)) AS codes_postaux,
       CAST(count(DISTINCT code_postal) AS INT) AS n_codes
FROM (@@silver_sales@@) GROUP BY code_departement
