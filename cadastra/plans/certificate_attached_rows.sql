-- Gold sales with the matched certificate, its parsed fields and the postal-code zone share.
WITH g AS (@@gold_rows@@),
m AS (@@certificate_match@@),
p AS (SELECT numero_dpe, CASE WHEN annee_construction BETWEEN 1000 AND 2030 THEN annee_construction END AS annee_c,
             deperditions_enveloppe
      FROM (SELECT DISTINCT ON (numero_dpe) * FROM energy_certs)),
z AS (@@certificate_zone_share@@)
SELECT g.*, m.numero_dpe, m.dpe_classe, m.dpe_ecart_surface, m.dpe_nb_candidats, m.dpe_qualite_appariement,
       p.annee_c AS annee_construction,
       CASE WHEN p.annee_c < 1949 THEN 'avant 1949' WHEN p.annee_c < 1975 THEN '1949-1974'
            WHEN p.annee_c < 1990 THEN '1975-1989' WHEN p.annee_c < 2006 THEN '1990-2005'
            WHEN p.annee_c IS NOT NULL THEN 'depuis 2006' END AS periode_construction,
       round(p.deperditions_enveloppe / nullif(g.surface_bati, 0), 3) AS dpe_deperdition_enveloppe_m2,
       z.zone_nb_dpe, round(z.zone_part_dpe_fg, 4) AS zone_part_dpe_fg
FROM g LEFT JOIN m USING (id_mutation) LEFT JOIN p USING (numero_dpe) LEFT JOIN z USING (code_postal)
