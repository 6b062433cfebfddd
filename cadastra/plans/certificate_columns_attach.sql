-- Certificate-derived columns of every gold sale.
SELECT id_mutation, dpe_classe, annee_construction, periode_construction, dpe_deperdition_enveloppe_m2,
       zone_nb_dpe, zone_part_dpe_fg
FROM (@@certificate_attached_rows@@)
