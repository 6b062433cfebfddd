-- Income and housing shares per census tract, withheld under 50 households.
WITH n AS (SELECT iris, TRY_CAST(replace(CASE WHEN lower(trim(disp_med21)) IN ('ns', 'nd', '') THEN NULL
                 ELSE trim(disp_med21) END, ',', '.') AS DOUBLE) AS rev FROM tract_income),
i AS (SELECT iris, max(rev) AS rev FROM n GROUP BY iris),
h AS (SELECT iris,
             max(TRY_CAST(replace(trim(p21_log), ',', '.') AS DOUBLE)) AS lg,
             max(TRY_CAST(replace(trim(p21_appart), ',', '.') AS DOUBLE)) AS ap,
             max(TRY_CAST(replace(trim(p21_rp), ',', '.') AS DOUBLE)) AS rp,
             max(TRY_CAST(replace(trim(p21_rp_prop), ',', '.') AS DOUBLE)) AS pr
      FROM tract_housing GROUP BY iris),
j AS (SELECT coalesce(i.iris, h.iris) AS code_iris, rev, lg, ap, rp, pr, CAST(round(rp) AS INT) AS men
      FROM i FULL JOIN h ON i.iris = h.iris)
SELECT code_iris, CASE WHEN men >= 50 THEN rev END AS revenu_median_iris,
       CASE WHEN men >= 50 AND lg > 0 THEN ap / lg END AS part_logements_collectifs_iris,
       CASE WHEN men >= 50 AND rp > 0 THEN pr / rp END AS part_proprietaires_iris, men AS iris_nb_menages
FROM j
