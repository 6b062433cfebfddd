-- Three-row moving average of each monthly trend series, first two rows dropped.
SELECT code_departement, code_type_local, segment, mois_index, prix_m2_median, ma3 FROM (
  SELECT *, avg(prix_m2_median) OVER w AS ma3, row_number() OVER (PARTITION BY code_departement,
         code_type_local, segment ORDER BY mois_index) AS rn
  FROM (@@monthly_trend@@)
  WINDOW w AS (PARTITION BY code_departement, code_type_local, segment ORDER BY mois_index
               ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
WHERE rn > 2
