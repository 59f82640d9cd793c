-- Strongly felt entities, numbered by genre and entity, both descending by bytes.
WITH RECURSIVE
-- include: facts_ctes
-- include: profile_ctes
SELECT collection, orientation,
       row_number() OVER (PARTITION BY collection, orientation ORDER BY genre DESC, entity DESC) AS position,
       genre, entity, avg_sent, coalesce(std_raw, 0.0) AS std_sent, num_sents, sent_hist
FROM st WHERE abs(avg_sent) > 0.3
