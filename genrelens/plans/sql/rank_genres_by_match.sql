-- Profiles ranked by the mean similarity of a query's matched entities, weighted by tfidf.
WITH RECURSIVE
-- include: gaussian_match_ctes
scored AS (
  SELECT query_id, collection, orientation, genre, round(sum(similarity * tfidf) / sum(tfidf), 9) AS score, count(*) AS matched
  FROM gmatch GROUP BY ALL HAVING sum(tfidf) > 0
)
SELECT query_id, collection, orientation,
       CAST(row_number() OVER (PARTITION BY query_id, collection, orientation ORDER BY score DESC, genre) AS INTEGER) AS rank,
       genre, score, matched
FROM scored
