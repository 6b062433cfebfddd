-- Transfer duties, notary fees, security fee and disbursements per file.
SELECT dossier_id, taux_dmto, CAST(round(CAST(droits AS DECIMAL(38, 9)), 2) AS DOUBLE) AS droits, CAST(round(CAST(emoluments AS DECIMAL(38, 9)), 2) AS DOUBLE) AS emoluments_ttc,
       CAST(round(CAST(csi AS DECIMAL(38, 9)), 2) AS DOUBLE) AS csi, CAST(round(CAST(debours AS DECIMAL(38, 9)), 2) AS DOUBLE) AS debours, CAST(round(CAST(frais AS DECIMAL(38, 9)), 2) AS DOUBLE) AS total_frais_acquisition,
       CAST(round(CAST(frais / prix_bien AS DECIMAL(38, 9)), 4) AS DOUBLE) AS part_du_prix
FROM (@@applicant_costs@@)
