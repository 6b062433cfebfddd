-- Rent and gross yield of a home bought at each sector's median price.
WITH g AS (SELECT * FROM (@@gold_rows@@) WHERE nature_mutation <> 'Vente en l''état futur d''achèvement'),
t AS (SELECT * FROM (@@sector_statistics@@)),
p AS (SELECT t.code_commune, t.code_type_local, median(g.valeur_fonciere) AS prix_median
      FROM t JOIN g USING (code_commune, code_type_local)
      WHERE t.periode = 'toutes' OR g.annee = (SELECT max(annee) FROM (@@gold_rows@@)) GROUP BY ALL),
j AS (SELECT t.code_commune, t.code_type_local, t.nom_secteur, t.median, p.prix_median,
             p.prix_median / t.median AS surface_equivalente, r.loyer_m2, r.bas_m2, r.haut_m2
      FROM t JOIN p USING (code_commune, code_type_local)
      LEFT JOIN (@@rent_reference_clean@@) r
        ON r.insee_c = t.code_commune AND r.type_bien = CASE t.code_type_local WHEN '1' THEN 'maison' ELSE 'appartement' END)
SELECT code_commune, code_type_local, nom_secteur, median, prix_median, surface_equivalente,
       surface_equivalente * loyer_m2 AS loyer_mensuel, surface_equivalente * bas_m2 AS loyer_bas,
       surface_equivalente * haut_m2 AS loyer_haut, 12 * surface_equivalente * loyer_m2 / prix_median AS rendement_brut,
       12 * surface_equivalente * loyer_m2 * (pow(1.02, 10) - 1) / 0.02 AS loyers_cumules
FROM j
