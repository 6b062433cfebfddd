-- Sectors with at least 30 sales ranked by median price, with reference rent and gross yield.
WITH s AS (SELECT * FROM (@@sector_statistics@@) WHERE n_total >= 30),
r AS (@@rent_reference_clean@@)
SELECT s.code_commune, s.code_type_local, s.nom_secteur, s.median, s.n_total, r.loyer_m2,
       12 * r.loyer_m2 / s.median AS rendement_brut,
       CAST(row_number() OVER (ORDER BY s.median DESC, s.code_commune, s.code_type_local) AS INT) AS rank
FROM s LEFT JOIN r ON r.insee_c = s.code_commune
  AND r.type_bien = CASE s.code_type_local WHEN '1' THEN 'maison' WHEN '2' THEN 'appartement' END
