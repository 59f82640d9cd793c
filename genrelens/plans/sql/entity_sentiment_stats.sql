-- Statistics of every genre and entity before the strength filter; one value gives a null deviation.
WITH RECURSIVE
-- include: facts_ctes
-- include: profile_ctes
SELECT collection, orientation, genre, entity, avg_sent,
       CASE WHEN isnan(std_raw) THEN NULL ELSE std_raw END AS std_sent, num_sents, sent_hist,
       abs(avg_sent) > 0.3 AS strong
FROM st
