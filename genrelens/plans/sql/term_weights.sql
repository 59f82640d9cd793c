-- Each genre's distinct entities with vocabulary position and TF-IDF weight.
WITH RECURSIVE
-- include: facts_ctes
-- include: profile_ctes
SELECT st.collection, st.orientation, st.genre, st.entity, CAST(v.vocab_index AS INTEGER) AS vocab_index,
       st.tf * ln((n.n_genres + 1.0) / (v.df + 1.0)) AS tfidf
FROM st JOIN v USING (collection, orientation, entity) JOIN n USING (collection, orientation)
WHERE v.vocab_index < 262144
