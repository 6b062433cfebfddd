-- Match rate by quality, sale year and dwelling type.
WITH a AS (SELECT annee, code_type_local, coalesce(dpe_qualite_appariement, 'aucune') AS qualite
           FROM (@@certificate_attached_rows@@))
SELECT annee, code_type_local, qualite, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY annee, code_type_local) AS share
FROM a GROUP BY annee, code_type_local, qualite
