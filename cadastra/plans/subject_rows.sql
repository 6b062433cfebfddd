-- Parsed and screened valuation requests with their address key.
WITH e AS (SELECT * FROM (SELECT DISTINCT ON (id) * FROM estimates)),
p AS (
  SELECT *, coalesce(list_last(list_filter(regexp_extract_all(query, '(\d+)'), lambda t: length(t) = 5)),
                     postal_code) AS code_postal,
         nullif(rooms, 0) AS rooms_norm,
         regexp_replace(regexp_replace(trim(regexp_replace(strip_accents(lower(commune)), '[^a-z0-9]+', ' ', 'g')),
                        '^ste ', 'sainte '), '^st ', 'saint ') AS commune_norm
  FROM e)
SELECT id, commune_norm, code_postal, substr(code_postal, 1, 2) AS departement, lower(property_type) AS type,
       area_m2, CAST(rooms_norm AS INT) AS rooms_norm,
       CASE WHEN substr(code_postal, 1, 2) NOT IN ('75', '77', '78', '91', '92', '93', '94', '95')
              OR code_postal IS NULL THEN 'hors_zone'
            WHEN NOT (area_m2 BETWEEN 5 AND 2000) THEN 'surface'
            WHEN rooms_norm > 30 THEN 'pieces'
            WHEN rooms_norm IS NOT NULL AND NOT (area_m2 / rooms_norm BETWEEN 5 AND 200) THEN 'surface_par_piece'
       END AS reject_reason,
       address, dpe_classe, estimated_price,
       CASE lower(property_type) WHEN 'maison' THEN '1' WHEN 'appartement' THEN '2' END AS type_code,
       nullif(regexp_extract(trim(address), '^(\d+)', 1), '') AS k_num,
       trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(strip_accents(upper(regexp_replace(regexp_replace(strip_accents(trim(address)), '(?i)^\d+\s*(bis|ter|quater|[a-z])?\b\s*', ''), '\s*\b\d{5}\b.*$', ''))), '[-''’.,/]', ' ', 'g'), '\bAV\b', 'AVENUE', 'g'), '\bBD\b', 'BOULEVARD', 'g'), '\bBLD\b', 'BOULEVARD', 'g'), '\bCHE\b', 'CHEMIN', 'g'), '\bCHEM\b', 'CHEMIN', 'g'), '\bIMP\b', 'IMPASSE', 'g'), '\bPL\b', 'PLACE', 'g'), '\bALL\b', 'ALLEE', 'g'), '\bSQ\b', 'SQUARE', 'g'), '\bCRS\b', 'COURS', 'g'), '\bPAS\b', 'PASSAGE', 'g'), '\bPASS\b', 'PASSAGE', 'g'), '\bFG\b', 'FAUBOURG', 'g'), '\bRTE\b', 'ROUTE', 'g'), '\bVLA\b', 'VILLA', 'g'), '\bQU\b', 'QUAI', 'g'), '\bRPT\b', 'ROND POINT', 'g'), '\bSEN\b', 'SENTIER', 'g'), '\bRES\b', 'RESIDENCE', 'g'), '\bHAM\b', 'HAMEAU', 'g'), '\bLOT\b', 'LOTISSEMENT', 'g'), '\bPRV\b', 'PARVIS', 'g'), '\bPROM\b', 'PROMENADE', 'g'), '\bSTE\b', 'SAINTE', 'g'), '\bST\b', 'SAINT', 'g'), '\bGAL\b', 'GENERAL', 'g'), '\bMAL\b', 'MARECHAL', 'g'), '\bPDT\b', 'PRESIDENT', 'g'), '\bPROF\b', 'PROFESSEUR', 'g'), '\bDR\b', 'DOCTEUR', 'g'), '\bCDT\b', 'COMMANDANT', 'g'), '\bCPT\b', 'CAPITAINE', 'g'), '\bLT\b', 'LIEUTENANT', 'g'), '\bCOL\b', 'COLONEL', 'g'), '\b(DE|DU|DES|LA|LE|LES|L|D|ET|A|AU|AUX)\b', ' ', 'g'), '\s+', ' ', 'g')) AS k_voie
FROM p
