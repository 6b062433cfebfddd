-- Per-sale flags of the silver steps (shared by the loss journal and diagnostics).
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
  SELECT id_mutation, median(longitude) AS longitude, median(latitude) AS latitude,
         min(code_commune) AS code_commune, min(code_departement) AS code_departement
  FROM kept GROUP BY id_mutation),
dwa AS (
  SELECT id_mutation, sum(surface_reelle_bati) AS surface_bati, sum(nombre_pieces_principales) AS nb_pieces,
         count(*) AS nb_logements
  FROM dw GROUP BY id_mutation),
sales AS (SELECT * FROM hdr JOIN dwa USING (id_mutation)),
located AS (
  SELECT * FROM sales WHERE nb_logements = 1 AND surface_bati >= 9 AND longitude IS NOT NULL
    AND latitude IS NOT NULL AND code_commune IS NOT NULL),
cent AS (SELECT code_departement, median(latitude) AS clat, median(longitude) AS clon FROM located GROUP BY ALL),
coherent AS (
  SELECT located.* FROM located JOIN cent USING (code_departement)
  WHERE latitude BETWEEN 41 AND 51.5 AND longitude BETWEEN -5.5 AND 9.8
    AND abs(latitude - clat) <= 1.5 AND abs(longitude - clon) <= 1.5)
SELECT s.id_mutation, s.nb_logements, s.surface_bati, s.nb_pieces, s.latitude, s.longitude, s.code_commune,
       s.code_departement,
       s.nb_logements = 1 AS ok6,
       s.nb_logements = 1 AND s.surface_bati >= 9 AS ok7,
       s.id_mutation IN (SELECT id_mutation FROM located) AS ok8,
       s.id_mutation IN (SELECT id_mutation FROM coherent) AS ok9
FROM sales s
