-- The twenty facts with the highest sentiment, with a total tie-break.
WITH RECURSIVE
-- include: facts_ctes
SELECT CAST(row_number() OVER (ORDER BY sentiment DESC, collection, orientation, review_id, entity_pos, genre) AS INTEGER)
         AS rank, collection, orientation, review_id, entity_pos, genre, entity, sentiment
FROM facts
ORDER BY sentiment DESC, collection, orientation, review_id, entity_pos, genre
LIMIT 20
