-- Running pairwise average of each genre entity's sentiments, ordered by review and mention.
WITH RECURSIVE
-- include: facts_ctes
SELECT collection, orientation, genre, entity,
       list_reduce(list(sentiment ORDER BY review_id, entity_pos), lambda acc, x: (acc + x) / 2) AS sentiment,
       count(*) AS facts
FROM facts GROUP BY ALL
