-- Entity vocabulary per collection and orientation: position by total facts, then entity; capped.
WITH RECURSIVE
-- include: facts_ctes
-- include: profile_ctes
SELECT v.collection, v.orientation, v.entity, CAST(v.vocab_index AS INTEGER) AS vocab_index, v.total,
       v.df AS genres, n.n_genres
FROM v JOIN n USING (collection, orientation) WHERE v.vocab_index < 262144
