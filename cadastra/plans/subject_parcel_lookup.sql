-- Parcel of each valid subject from its address among gold sales.
WITH g AS (SELECT code_postal AS k_cp, adresse_numero AS k_num, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(strip_accents(upper(adresse_nom_voie)), '[-''’.,/]', ' ', 'g'), '\bAV\b', 'AVENUE', 'g'), '\bBD\b', 'BOULEVARD', 'g'), '\bBLD\b', 'BOULEVARD', 'g'), '\bCHE\b', 'CHEMIN', 'g'), '\bCHEM\b', 'CHEMIN', 'g'), '\bIMP\b', 'IMPASSE', 'g'), '\bPL\b', 'PLACE', 'g'), '\bALL\b', 'ALLEE', 'g'), '\bSQ\b', 'SQUARE', 'g'), '\bCRS\b', 'COURS', 'g'), '\bPAS\b', 'PASSAGE', 'g'), '\bPASS\b', 'PASSAGE', 'g'), '\bFG\b', 'FAUBOURG', 'g'), '\bRTE\b', 'ROUTE', 'g'), '\bVLA\b', 'VILLA', 'g'), '\bQU\b', 'QUAI', 'g'), '\bRPT\b', 'ROND POINT', 'g'), '\bSEN\b', 'SENTIER', 'g'), '\bRES\b', 'RESIDENCE', 'g'), '\bHAM\b', 'HAMEAU', 'g'), '\bLOT\b', 'LOTISSEMENT', 'g'), '\bPRV\b', 'PARVIS', 'g'), '\bPROM\b', 'PROMENADE', 'g'), '\bSTE\b', 'SAINTE', 'g'), '\bST\b', 'SAINT', 'g'), '\bGAL\b', 'GENERAL', 'g'), '\bMAL\b', 'MARECHAL', 'g'), '\bPDT\b', 'PRESIDENT', 'g'), '\bPROF\b', 'PROFESSEUR', 'g'), '\bDR\b', 'DOCTEUR', 'g'), '\bCDT\b', 'COMMANDANT', 'g'), '\bCPT\b', 'CAPITAINE', 'g'), '\bLT\b', 'LIEUTENANT', 'g'), '\bCOL\b', 'COLONEL', 'g'), '\b(DE|DU|DES|LA|LE|LES|L|D|ET|A|AU|AUX)\b', ' ', 'g'), '\s+', ' ', 'g')) AS k_voie, id_parcelle
           FROM (@@gold_rows@@)),
pp AS (SELECT k_cp, k_num, k_voie, id_parcelle, count(*) AS n FROM g GROUP BY ALL),
pk AS (SELECT k_cp, k_num, k_voie, arg_min(id_parcelle, (-n, id_parcelle)) AS id_parcelle, sum(n) AS n_sales_at_address
       FROM pp GROUP BY ALL),
s AS (SELECT id, code_postal AS k_cp, k_num, k_voie FROM (@@subject_rows@@)
      WHERE reject_reason IS NULL AND address IS NOT NULL)
SELECT id, id_parcelle, CAST(n_sales_at_address AS BIGINT) AS n_sales_at_address FROM s JOIN pk USING (k_cp, k_num, k_voie)
