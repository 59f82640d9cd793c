-- The nine best genres of every analysed query by Naive Bayes on its strongly felt entities.
WITH RECURSIVE
-- include: nb_query_ctes
mx AS (
  SELECT query_id, genre, log_score AS log_score, log_score - max(log_score) OVER (PARTITION BY query_id) AS shifted FROM scores
), prob AS (
  SELECT query_id, genre, log_score, exp(shifted) / sum(exp(shifted)) OVER (PARTITION BY query_id) AS probability
  FROM mx
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, genre, log_score, probability FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY probability DESC, genre) AS rank
  FROM prob) WHERE rank <= 9
