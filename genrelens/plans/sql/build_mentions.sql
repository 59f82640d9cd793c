-- Mention rows of each review's current analysis (the mentions stage).
WITH RECURSIVE
-- include: mention_ctes
SELECT * FROM mentions
