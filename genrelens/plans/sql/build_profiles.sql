-- Profiles: strongly felt entities with TF-IDF weight, position and sentiment statistics.
WITH RECURSIVE
-- include: facts_ctes
-- include: profile_ctes
SELECT st.collection, st.orientation, st.genre, st.entity, st.tf,
       st.tf * ln((n.n_genres + 1.0) / (v.df + 1.0)) AS tfidf, CAST(v.vocab_index AS INTEGER) AS vocab_index,
       st.avg_sent, coalesce(CASE WHEN isnan(st.std_raw) THEN NULL ELSE st.std_raw END, 0.0) AS std_sent,
       st.num_sents, st.sent_hist
FROM st JOIN v USING (collection, orientation, entity) JOIN n USING (collection, orientation)
WHERE abs(st.avg_sent) > 0.3 AND v.vocab_index < 262144
