-- Naive Bayes log scores of every analysed query for every training genre.
-- include: query_ctes
-- include: nb_ctes
feat AS (
  SELECT q.query_id, q.entity, v.idf AS x FROM qstats q JOIN voc v USING (entity) WHERE q.strong
), contrib AS (
  SELECT f.query_id, t.genre, sum(f.x * t.theta) AS s FROM feat f JOIN theta t USING (entity) GROUP BY ALL
), raw_contrib AS (
  SELECT f.query_id, t.genre, sum(t.theta) AS s FROM feat f JOIN theta t USING (entity) GROUP BY ALL
), scores AS (
  SELECT a.query_id, g.genre, -ln(tn.n) + coalesce(c.s, 0.0) AS log_score,
         -ln(tn.n) + coalesce(r.s, 0.0) AS raw_score
  FROM analysed a CROSS JOIN tgenres g CROSS JOIN tn
  LEFT JOIN contrib c ON c.query_id = a.query_id AND c.genre = g.genre
  LEFT JOIN raw_contrib r ON r.query_id = a.query_id AND r.genre = g.genre
)
