-- Latest value of each trend series and its change against twelve rows earlier.
WITH t AS (SELECT *, lag(prix_m2_median, 12) OVER (PARTITION BY code_departement, code_type_local, segment
                                                  ORDER BY mois_index) AS prev
           FROM (@@monthly_trend@@))
SELECT code_departement, code_type_local, segment, arg_max(mois_index, mois_index) AS last_mois_index,
       arg_max(prix_m2_median, mois_index) AS last_value, arg_max({'p': prev}, mois_index).p AS prev_value,
       arg_max(prix_m2_median, mois_index) / arg_max({'p': prev}, mois_index).p - 1 AS change
FROM t GROUP BY ALL
