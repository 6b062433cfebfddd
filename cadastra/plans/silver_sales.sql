-- One clean row per single-dwelling house or flat sale (reference SQL for the silver job).
WITH l1 AS (
  SELECT DISTINCT id_mutation, date_mutation, numero_disposition, nature_mutation, valeur_fonciere,
         adresse_numero, adresse_suffixe, adresse_nom_voie, adresse_code_voie, code_postal,
         code_commune, nom_commune, code_departement, id_parcelle, lot1_numero,
         lot1_surface_carrez, nombre_lots, code_type_local, type_local, surface_reelle_bati,
         nombre_pieces_principales, surface_terrain, longitude, latitude
  FROM deed_lines),
kept AS (
  SELECT * FROM l1
  WHERE nature_mutation IN ('Vente', 'Vente en l''état futur d''achèvement') AND valeur_fonciere > 0),
dw AS (
  SELECT DISTINCT id_mutation, id_parcelle, code_type_local, type_local, surface_reelle_bati,
         nombre_pieces_principales
  FROM kept WHERE code_type_local IN ('1', '2')),
hdr AS (
  SELECT id_mutation, max(valeur_fonciere) AS valeur_fonciere,
         max(valeur_fonciere) - min(valeur_fonciere) AS ecart_valeur,
         median(longitude) AS longitude, median(latitude) AS latitude,
         count(*) AS nb_lignes_source, min(date_mutation) AS date_mutation,
         min(nature_mutation) AS nature_mutation, min(code_commune) AS code_commune,
         min(nom_commune) AS nom_commune, min(code_postal) AS code_postal,
         min(code_departement) AS code_departement
  FROM kept GROUP BY id_mutation),
dwa AS (
  SELECT id_mutation, sum(surface_reelle_bati) AS surface_bati,
         sum(nombre_pieces_principales) AS nb_pieces, count(*) AS nb_logements,
         count(DISTINCT id_parcelle) AS nb_parcelles, min(id_parcelle) AS id_parcelle,
         min(code_type_local) AS code_type_local, min(type_local) AS type_local
  FROM dw GROUP BY id_mutation),
land AS (
  SELECT id_mutation, sum(surface_terrain) AS surface_terrain
  FROM (SELECT DISTINCT id_mutation, id_parcelle, surface_terrain FROM kept) GROUP BY id_mutation),
addr AS (
  SELECT id_mutation,
         arg_min({'n': adresse_numero, 's': adresse_suffixe, 'v': adresse_nom_voie, 'l': lot1_numero},
                 concat_ws('|', coalesce(lot1_numero, ''), coalesce(adresse_numero, ''),
                           coalesce(adresse_suffixe, ''), coalesce(adresse_nom_voie, ''))) AS a
  FROM kept WHERE code_type_local IN ('1', '2') GROUP BY id_mutation),
located AS (
  SELECT * FROM hdr JOIN dwa USING (id_mutation) LEFT JOIN land USING (id_mutation)
  LEFT JOIN addr USING (id_mutation)
  WHERE nb_logements = 1 AND surface_bati >= 9 AND longitude IS NOT NULL
    AND latitude IS NOT NULL AND code_commune IS NOT NULL),
cent AS (
  SELECT code_departement, median(latitude) AS clat, median(longitude) AS clon
  FROM located GROUP BY code_departement)
SELECT id_mutation, date_mutation, nature_mutation, code_departement, code_commune, nom_commune,
       code_postal, id_parcelle, code_type_local, type_local, valeur_fonciere, ecart_valeur,
       surface_bati,
       CASE WHEN surface_bati / nullif(nb_pieces, 0) < 8 THEN NULL ELSE nb_pieces END AS nb_pieces,
       nb_logements, nb_parcelles, surface_terrain, longitude, latitude, nb_lignes_source,
       a.n AS adresse_numero, a.s AS adresse_suffixe, a.v AS adresse_nom_voie, a.l AS lot1_numero
FROM located JOIN cent USING (code_departement)
WHERE latitude BETWEEN 41 AND 51.5 AND longitude BETWEEN -5.5 AND 9.8
  AND abs(latitude - clat) <= 1.5 AND abs(longitude - clon) <= 1.5
