-- Expression on nom: commune name without case, accents and punctuation, 'st' spelled out, city districts by number.
regexp_replace(regexp_replace(regexp_replace(trim(regexp_replace(strip_accents(lower(nom)), '[^a-z0-9]+', ' ', 'g')),
  '^ste ', 'sainte '), '^st ', 'saint '), '^(paris|lyon|marseille) 0*([0-9]{1,2}) ?(er|e|eme|nd|nde)?( arrondissement)?$', '\1 \2')
