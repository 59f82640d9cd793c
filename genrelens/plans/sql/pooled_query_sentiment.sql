-- Per query and entity: running pairwise average over text_no, then entity_pos.
WITH RECURSIVE
-- include: query_ctes
SELECT query_id, entity,
       list_reduce(list(sentiment ORDER BY text_no, entity_pos), lambda acc, x: (acc + x) / 2) AS sentiment,
       count(*) AS mentions, count(DISTINCT text_no) AS texts
FROM query_mentions GROUP BY ALL
