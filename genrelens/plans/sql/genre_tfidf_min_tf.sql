-- TF-IDF after dropping entities under 1% of their genre's bag; df counts surviving bags.
WITH RECURSIVE
-- include: facts_ctes
-- include: profile_ctes
bag AS (
  SELECT collection, orientation, genre, sum(tf) AS n_bag FROM st GROUP BY ALL
), kept AS (
  SELECT st.* FROM st JOIN bag USING (collection, orientation, genre)
  JOIN v USING (collection, orientation, entity)
  WHERE st.tf >= 0.01 * bag.n_bag AND v.vocab_index < 262144
), kdf AS (
  SELECT collection, orientation, entity, count(*) AS df FROM kept GROUP BY ALL
)
SELECT k.collection, k.orientation, k.genre, k.entity, k.tf, kdf.df,
       ln((n.n_genres + 1.0) / (kdf.df + 1.0)) AS idf, k.tf * ln((n.n_genres + 1.0) / (kdf.df + 1.0)) AS tfidf
FROM kept k JOIN kdf USING (collection, orientation, entity) JOIN n USING (collection, orientation)
