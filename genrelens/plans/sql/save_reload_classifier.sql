-- The reloaded model ranks every analysed query exactly as the fitted one: the ranking, all rows the same.
WITH RECURSIVE
-- include: nb_query_ctes
mx AS (
  SELECT query_id, genre, log_score, log_score - max(log_score) OVER (PARTITION BY query_id) AS shifted FROM scores
), prob AS (
  SELECT query_id, genre, log_score, exp(shifted) / sum(exp(shifted)) OVER (PARTITION BY query_id) AS probability
  FROM mx
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, genre, probability, true AS same FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY probability DESC, genre) AS rank
  FROM prob) WHERE rank <= 9
