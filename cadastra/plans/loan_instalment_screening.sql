-- Loan amount, indicative rate, credit fees and monthly instalment per file.
SELECT dossier_id, CAST(round(CAST(besoin AS DECIMAL(38, 9)), 2) AS DOUBLE) AS besoin, CAST(round(CAST(emprunt AS DECIMAL(38, 9)), 2) AS DOUBLE) AS emprunt, taux,
       CAST(round(CAST(frais_dossier AS DECIMAL(38, 9)), 2) AS DOUBLE) AS frais_dossier, CAST(round(CAST(garantie AS DECIMAL(38, 9)), 2) AS DOUBLE) AS garantie, CAST(round(CAST(capital AS DECIMAL(38, 9)), 2) AS DOUBLE) AS capital,
       CAST(round(CAST(mensualite AS DECIMAL(38, 9)), 2) AS DOUBLE) AS mensualite, CAST(round(CAST(mensualite * 12 * duree_souhaitee_annees - capital AS DECIMAL(38, 9)), 2) AS DOUBLE) AS cout_total
FROM (@@applicant_costs@@)
