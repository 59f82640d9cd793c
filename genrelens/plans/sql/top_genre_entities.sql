-- The ten strongly felt entities with the highest TF-IDF per genre.
WITH RECURSIVE
-- include: facts_ctes
-- include: profile_ctes
prof AS (
  SELECT st.collection, st.orientation, st.genre, st.entity, st.tf,
         st.tf * ln((n.n_genres + 1.0) / (v.df + 1.0)) AS tfidf, st.avg_sent,
         coalesce(CASE WHEN isnan(st.std_raw) THEN NULL ELSE st.std_raw END, 0.0) AS std_sent, st.num_sents
  FROM st JOIN v USING (collection, orientation, entity) JOIN n USING (collection, orientation)
  WHERE abs(st.avg_sent) > 0.3 AND v.vocab_index < 262144
)
SELECT collection, orientation, genre, CAST(rank AS INTEGER) AS rank, entity, tfidf, tf, avg_sent, std_sent, num_sents
FROM (SELECT *, row_number() OVER (PARTITION BY collection, orientation, genre ORDER BY tfidf DESC, entity) AS rank
      FROM prof)
WHERE rank <= 10
