-- Price per m², calendar columns and outlier removal.
SELECT id_mutation, code_commune, code_departement, code_type_local, annee, mois, trimestre,
       mois_index, prix_m2, mediane_reference
FROM (@@gold_rows@@)
