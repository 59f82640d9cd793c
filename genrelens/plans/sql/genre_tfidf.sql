-- TF-IDF of every genre and vocabulary entity, each genre one document.
WITH RECURSIVE
-- include: facts_ctes
-- include: profile_ctes
SELECT st.collection, st.orientation, st.genre, st.entity, st.tf, v.df,
       ln((n.n_genres + 1.0) / (v.df + 1.0)) AS idf, st.tf * ln((n.n_genres + 1.0) / (v.df + 1.0)) AS tfidf
FROM st JOIN v USING (collection, orientation, entity) JOIN n USING (collection, orientation)
WHERE v.vocab_index < 262144
