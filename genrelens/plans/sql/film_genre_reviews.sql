-- Films labelled Horror: their genres, label lines and existing labelled reviews.
WITH RECURSIVE
-- include: mention_ctes
-- include: label_ctes
fl AS (
  SELECT * FROM decoded WHERE list_contains(genres, 'Horror') AND film_id IS NOT NULL
), ex AS (
  SELECT DISTINCT collection, orientation, review_id AS review_index FROM keyed
)
SELECT f.film_id, list_sort(list_distinct(flatten(list(f.genres)))) AS genres, count(*) AS label_lines,
       (SELECT count(*) FROM (SELECT DISTINCT x.collection, x.orientation, x.review_index FROM fl x
                              JOIN ex USING (collection, orientation, review_index) WHERE x.film_id = f.film_id))
         AS reviews
FROM fl f GROUP BY f.film_id
