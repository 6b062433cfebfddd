-- Acquisition costs and loan of every applicant (unrounded), shared by the screening checks.
WITH a AS (
  SELECT *, CASE WHEN type_bien = 'neuf' THEN 0.00715
                 ELSE d + 0.012 + 0.0237 * d END AS taux_dmto
  FROM (SELECT *, CASE WHEN primo_accedant OR departement = '36' THEN 0.045 ELSE 0.05 END AS d FROM applicants)),
c AS (
  SELECT *, prix_bien * taux_dmto AS droits,
         CASE WHEN prix_bien <= 0 THEN 0 ELSE 1.2 * (
           greatest(least(prix_bien, 6500) - 0, 0) * 0.03870 + greatest(least(prix_bien, 17000) - 6500, 0) * 0.01596
           + greatest(least(prix_bien, 60000) - 17000, 0) * 0.01064 + greatest(prix_bien - 60000, 0) * 0.00799) END
           AS emoluments,
         0.001 * prix_bien AS csi, 1200.0 AS debours
  FROM a),
l AS (
  SELECT *, droits + emoluments + csi + debours AS frais,
         prix_bien + coalesce(montant_travaux, 0) + droits + emoluments + csi + debours AS besoin
  FROM c),
r AS (
  SELECT *, greatest(0, besoin - coalesce(apport, 0)) AS emprunt,
         CASE WHEN abs(duree_souhaitee_annees - 15) <= abs(duree_souhaitee_annees - 20)
                   AND abs(duree_souhaitee_annees - 15) <= abs(duree_souhaitee_annees - 25) THEN 0.0295
              WHEN abs(duree_souhaitee_annees - 20) <= abs(duree_souhaitee_annees - 25) THEN 0.0310
              ELSE 0.0330 END AS taux
  FROM l),
k AS (
  SELECT *, least(greatest(0.01 * emprunt, 500), 1500) AS frais_dossier,
         emprunt * CASE WHEN type_garantie = 'hypotheque' THEN 0.015 ELSE 0.012 END AS garantie
  FROM r),
m AS (SELECT *, emprunt + frais_dossier + garantie AS capital FROM k)
SELECT *, CASE WHEN capital <= 0 OR duree_souhaitee_annees <= 0 THEN 0
               ELSE capital * (taux / 12) / (1 - pow(1 + taux / 12, -12 * duree_souhaitee_annees)) END
          + capital * 0.0034 / 12 AS mensualite
FROM m
