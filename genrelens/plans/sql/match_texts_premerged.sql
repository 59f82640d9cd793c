-- Gaussian matching against one folded value per query entity: similarity is 1 - |mean difference|.
WITH RECURSIVE
-- include: query_ctes
-- include: prof_ctes
pooled AS (
  SELECT query_id, entity,
         list_reduce(list(sentiment ORDER BY text_no, entity_pos), lambda acc, x: (acc + x) / 2) AS sentiment
  FROM query_mentions GROUP BY ALL
)
SELECT q.query_id, p.collection, p.orientation, p.genre, p.entity, p.tfidf, p.avg_sent, p.std_sent,
       q.sentiment AS tst_avg_sent, 0.0 AS tst_std_sent, 1 - abs(p.avg_sent - q.sentiment) AS similarity
FROM prof p JOIN pooled q USING (entity)
