-- Certificate of each valid subject and the conflict with the class the user typed.
WITH s AS (SELECT id, type_code, area_m2, code_postal AS k_cp, k_num, k_voie,
                  nullif(upper(trim(dpe_classe)), '') AS user_class
           FROM (@@subject_rows@@) WHERE reject_reason IS NULL),
c AS (SELECT numero_dpe, etiquette_dpe, surface, date_dpe, type_batiment, annee_construction, deperditions_enveloppe,
             code_postal AS k_cp, numero AS k_num, voie_cle AS k_voie FROM (@@certificate_parse@@)),
p AS (SELECT s.id, c.* EXCLUDE (k_cp, k_num, k_voie), round(abs(c.surface - s.area_m2) / s.area_m2, 2) AS gap
      FROM s JOIN c USING (k_cp, k_num, k_voie)
      WHERE (c.type_batiment IS NULL OR (s.type_code = '1' AND c.type_batiment = 'maison')
             OR (s.type_code = '2' AND c.type_batiment IN ('appartement', 'immeuble')))
        AND abs(c.surface - s.area_m2) / s.area_m2 <= 0.10),
b AS (SELECT id, arg_min({'n': numero_dpe, 'c': etiquette_dpe, 'y': annee_construction, 'd': deperditions_enveloppe},
                          (gap, coalesce(-date_diff('day', DATE '1970-01-01', date_dpe), 1073741824), numero_dpe)) AS b
      FROM p GROUP BY id),
j AS (SELECT s.id, s.user_class, b.b FROM s LEFT JOIN b USING (id)),
k AS (SELECT *, coalesce(user_class IS NOT NULL AND b.c IS NOT NULL AND user_class <> b.c, false) AS conflit FROM j)
SELECT id, CASE WHEN NOT conflit THEN b.n END AS numero_dpe, coalesce(user_class, b.c) AS classe_finale,
       CASE WHEN user_class IS NOT NULL THEN 'utilisateur' WHEN b.c IS NOT NULL THEN 'dpe' END AS source, conflit,
       CASE WHEN NOT conflit THEN b.y END AS annee_construction, CASE WHEN NOT conflit THEN b.d END AS deperditions_enveloppe
FROM k
