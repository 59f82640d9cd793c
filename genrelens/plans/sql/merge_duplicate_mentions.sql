-- Per review and entity: running pairwise average in mention order, plain mean and count.
WITH RECURSIVE
-- include: mention_ctes
SELECT collection, orientation, review_id, entity,
       list_reduce(list(sentiment ORDER BY entity_pos), lambda acc, x: (acc + x) / 2) AS fold_sentiment,
       avg(sentiment) AS mean_sentiment, count(*) AS mentions
FROM mentions GROUP BY ALL
