-- What each entity of a query adds to the lead of its first genre over the second.
WITH RECURSIVE
-- include: nb_query_ctes
chances AS (
  SELECT query_id, genre, exp(log_score - max(log_score) OVER (PARTITION BY query_id)) AS e FROM scores
), places AS (
  SELECT query_id, genre, row_number() OVER (PARTITION BY query_id ORDER BY e DESC, genre) AS place FROM chances
), parts AS (
  SELECT q.query_id, q.entity, a.genre, b.genre AS runner_up, q.avg_sent, round(x.idf * (x.theta - y.theta), 9) AS contribution
  FROM qstats q JOIN places a ON a.query_id = q.query_id AND a.place = 1 JOIN places b ON b.query_id = q.query_id AND b.place = 2
  JOIN theta x ON x.entity = q.entity AND x.genre = a.genre JOIN theta y ON y.entity = q.entity AND y.genre = b.genre
  WHERE q.strong
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY contribution DESC, entity) AS INTEGER) AS position,
       entity, genre, runner_up, avg_sent, contribution
FROM parts
