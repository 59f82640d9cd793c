-- Facts: mentions fanned out to the distinct genres of their review's lowest label line.
-- include: mention_ctes
-- include: label_ctes
review_labels AS (
  SELECT collection, orientation, review_index AS review_id, list_distinct(genres) AS genres FROM (
    SELECT *, row_number() OVER (PARTITION BY collection, orientation, review_index
                                 ORDER BY line_no, payload, film_id) AS rn
    FROM decoded WHERE collection IS NOT NULL AND orientation IS NOT NULL AND review_index IS NOT NULL)
  WHERE rn = 1
), facts AS (
  SELECT m.collection, m.orientation, m.review_id, m.entity_pos, unnest(l.genres) AS genre, m.entity, m.sentiment
  FROM mentions m JOIN review_labels l USING (collection, orientation, review_id)
)
