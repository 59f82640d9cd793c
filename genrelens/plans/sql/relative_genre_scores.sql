-- Every genre's log score of every analysed query and its relative score 1 - score / total.
WITH RECURSIVE
-- include: nb_query_ctes
SELECT query_id, genre, log_score,
       CASE WHEN sum(log_score) OVER (PARTITION BY query_id) <> 0
            THEN 1 - log_score / sum(log_score) OVER (PARTITION BY query_id) END AS relative
FROM scores
