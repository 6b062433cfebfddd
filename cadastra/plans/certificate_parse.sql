-- Typed certificates with a valid class and an address key.
SELECT numero_dpe, upper(trim(etiquette_dpe)) AS etiquette_dpe, etiquette_ges, surface_habitable_logement AS surface,
       TRY_CAST(trim(date_etablissement_dpe) AS DATE) AS date_dpe, type_batiment,
       CAST(CASE WHEN annee_construction BETWEEN 1000 AND 2030 THEN annee_construction END AS INT) AS annee_construction,
       deperditions_enveloppe, code_postal_ban AS code_postal,
       nullif(regexp_extract(trim(adresse_ban), '^(\d+)', 1), '') AS numero,
       nullif(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(strip_accents(upper(regexp_replace(regexp_replace(strip_accents(trim(adresse_ban)), '(?i)^\d+\s*(bis|ter|quater|[a-z])?\b\s*', ''), '\s*\b\d{5}\b.*$', ''))), '[-''’.,/]', ' ', 'g'), '\bAV\b', 'AVENUE', 'g'), '\bBD\b', 'BOULEVARD', 'g'), '\bBLD\b', 'BOULEVARD', 'g'), '\bCHE\b', 'CHEMIN', 'g'), '\bCHEM\b', 'CHEMIN', 'g'), '\bIMP\b', 'IMPASSE', 'g'), '\bPL\b', 'PLACE', 'g'), '\bALL\b', 'ALLEE', 'g'), '\bSQ\b', 'SQUARE', 'g'), '\bCRS\b', 'COURS', 'g'), '\bPAS\b', 'PASSAGE', 'g'), '\bPASS\b', 'PASSAGE', 'g'), '\bFG\b', 'FAUBOURG', 'g'), '\bRTE\b', 'ROUTE', 'g'), '\bVLA\b', 'VILLA', 'g'), '\bQU\b', 'QUAI', 'g'), '\bRPT\b', 'ROND POINT', 'g'), '\bSEN\b', 'SENTIER', 'g'), '\bRES\b', 'RESIDENCE', 'g'), '\bHAM\b', 'HAMEAU', 'g'), '\bLOT\b', 'LOTISSEMENT', 'g'), '\bPRV\b', 'PARVIS', 'g'), '\bPROM\b', 'PROMENADE', 'g'), '\bSTE\b', 'SAINTE', 'g'), '\bST\b', 'SAINT', 'g'), '\bGAL\b', 'GENERAL', 'g'), '\bMAL\b', 'MARECHAL', 'g'), '\bPDT\b', 'PRESIDENT', 'g'), '\bPROF\b', 'PROFESSEUR', 'g'), '\bDR\b', 'DOCTEUR', 'g'), '\bCDT\b', 'COMMANDANT', 'g'), '\bCPT\b', 'CAPITAINE', 'g'), '\bLT\b', 'LIEUTENANT', 'g'), '\bCOL\b', 'COLONEL', 'g'), '\b(DE|DU|DES|LA|LE|LES|L|D|ET|A|AU|AUX)\b', ' ', 'g'), '\s+', ' ', 'g')), '') AS voie_cle
FROM (SELECT DISTINCT ON (numero_dpe) * FROM energy_certs)
WHERE upper(trim(etiquette_dpe)) IN ('A', 'B', 'C', 'D', 'E', 'F', 'G')
