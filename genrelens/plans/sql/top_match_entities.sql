-- Per query and profile, the hundred Gaussian matches with the highest tfidf.
WITH RECURSIVE
-- include: gaussian_match_ctes
SELECT query_id, collection, orientation, genre, CAST(rank AS INTEGER) AS rank, entity, tfidf, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id, collection, orientation, genre ORDER BY tfidf DESC, entity)
         AS rank FROM gmatch) WHERE rank <= 100
