-- Sales with less than 8 m² per room before neutralisation: the 20 worst and the share.
WITH f AS (SELECT * FROM (@@silver_steps@@) WHERE ok9 AND nb_pieces > 0),
r AS (SELECT id_mutation, surface_bati, nb_pieces, surface_bati / nb_pieces AS m2_par_piece FROM f)
SELECT *, (SELECT count(*) FROM r WHERE m2_par_piece < 8) AS n_below,
       (SELECT count(*) FROM r WHERE m2_par_piece < 8) / (SELECT count(*) FROM r) AS share_below
FROM r WHERE m2_par_piece < 8 ORDER BY m2_par_piece, id_mutation LIMIT 20
