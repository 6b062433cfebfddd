-- Share of non-compliant files by département and job status, with totals.
WITH c AS (SELECT a.departement, a.situation_professionnelle, NOT d.conforme AS nc
           FROM applicants a JOIN (@@debt_compliance_screening@@) d USING (dossier_id))
SELECT coalesce(departement, 'ALL') AS departement, coalesce(situation_professionnelle, 'ALL')
         AS situation_professionnelle, count(*) AS n, count(*) FILTER (WHERE nc) AS n_non_conformes,
       count(*) FILTER (WHERE nc) / count(*) AS part_non_conformes,
       count(*) FILTER (WHERE nc) / count(*) <= 0.20 AS dans_marge
FROM c GROUP BY ROLLUP (departement, situation_professionnelle)
