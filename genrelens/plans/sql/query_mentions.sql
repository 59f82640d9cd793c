-- Mention rows of every listed query text's current analysis.
WITH RECURSIVE
-- include: query_ctes
SELECT * FROM query_mentions
