-- One row per analysed review with its (entity, sentiment) list in mention order.
WITH RECURSIVE
-- include: mention_ctes
analysed AS (
  SELECT DISTINCT k.collection, k.orientation, k.review_id FROM keyed k JOIN cur c ON c.review_path = k.path
)
SELECT a.collection, a.orientation, a.review_id,
       coalesce(list({'entity': m.entity, 'sentiment': m.sentiment} ORDER BY m.entity_pos)
                FILTER (WHERE m.entity_pos IS NOT NULL), []) AS mentions
FROM analysed a LEFT JOIN mentions m USING (collection, orientation, review_id)
GROUP BY ALL
