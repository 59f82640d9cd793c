-- Per query and entity: mean, count, both single-value deviation rules and strength.
WITH RECURSIVE
-- include: query_ctes
SELECT * FROM qstats
