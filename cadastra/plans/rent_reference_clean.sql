-- Reference rents of the eight départements per commune and type.
SELECT DISTINCT insee_c, type_bien, dep,
       round(TRY_CAST(replace(trim(loypredm2), ',', '.') AS DOUBLE), 2) AS loyer_m2,
       round(TRY_CAST(replace(trim(lwr_ipm2), ',', '.') AS DOUBLE), 2) AS bas_m2,
       round(TRY_CAST(replace(trim(upr_ipm2), ',', '.') AS DOUBLE), 2) AS haut_m2,
       typpred, TRY_CAST(nullif(trim(nbobs_com), '') AS INT) AS nb_obs
FROM rent_refs WHERE dep IN ('75', '77', '78', '91', '92', '93', '94', '95')
