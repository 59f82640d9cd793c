-- Similarity against a genre's pos and neg profiles side by side, and which side is higher.
WITH RECURSIVE
-- include: gaussian_match_ctes
side AS (
  SELECT query_id, collection, genre, entity,
         max(similarity) FILTER (WHERE orientation = 'pos') AS pos_similarity,
         max(similarity) FILTER (WHERE orientation = 'neg') AS neg_similarity
  FROM gmatch GROUP BY ALL
)
SELECT *, CASE WHEN pos_similarity IS NULL AND neg_similarity IS NULL THEN 'tie'
               WHEN neg_similarity IS NULL THEN 'pos' WHEN pos_similarity IS NULL THEN 'neg'
               WHEN pos_similarity > neg_similarity THEN 'pos' WHEN pos_similarity < neg_similarity THEN 'neg'
               ELSE 'tie' END AS leaning
FROM side WHERE pos_similarity IS NOT NULL OR neg_similarity IS NOT NULL
