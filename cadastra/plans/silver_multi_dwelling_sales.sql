-- Sales set aside because they hold more than one dwelling.
WITH kept AS (
  SELECT * FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM deed_lines)
  WHERE nature_mutation IN ('Vente', 'Vente en l''état futur d''achèvement') AND valeur_fonciere > 0),
dw AS (SELECT DISTINCT id_mutation, id_parcelle, code_type_local, type_local, surface_reelle_bati,
              nombre_pieces_principales FROM kept WHERE code_type_local IN ('1', '2')),
h AS (SELECT id_mutation, max(valeur_fonciere) AS valeur_fonciere, min(code_commune) AS code_commune
      FROM kept GROUP BY id_mutation)
SELECT id_mutation, code_commune, valeur_fonciere, count(*) AS nb_logements,
       count(*) FILTER (WHERE code_type_local = '1') AS nb_maisons,
       count(*) FILTER (WHERE code_type_local = '2') AS nb_appartements,
       count(DISTINCT id_parcelle) AS nb_parcelles, sum(surface_reelle_bati) AS surface_bati,
       sum(nombre_pieces_principales) AS nb_pieces
FROM dw JOIN h USING (id_mutation) GROUP BY id_mutation, code_commune, valeur_fonciere HAVING count(*) > 1
