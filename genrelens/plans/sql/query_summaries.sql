-- Per query: its strongly felt entities, aligned statistics and pooled moments.
WITH RECURSIVE
-- include: query_ctes
strong AS (
  SELECT * FROM qstats WHERE strong
), moments AS (
  SELECT m.query_id, avg(m.sentiment) AS avg_sent, coalesce(stddev_samp(m.sentiment), 0.0) AS std_sent
  FROM query_mentions m JOIN strong s USING (query_id, entity) GROUP BY m.query_id
)
SELECT s.query_id, count(*) AS n_entities, list(s.entity ORDER BY s.entity) AS entities,
       list({'entity': s.entity, 'avg_sent': s.avg_sent, 'std_sent': s.std_classify} ORDER BY s.entity) AS stats,
       any_value(mo.avg_sent) AS avg_sent, any_value(mo.std_sent) AS std_sent
FROM strong s JOIN moments mo USING (query_id)
GROUP BY s.query_id
