-- Reviews without readable genres: those of their film's other label lines, else the classifier's best but NA.
WITH RECURSIVE
-- include: nb_ctes
chosen AS (
  SELECT collection, orientation, review_index AS review_id, film_id, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY collection, orientation, review_index ORDER BY line_no, payload, film_id) AS rn
    FROM decoded WHERE review_index IS NOT NULL) WHERE rn = 1
), lacking AS (
  SELECT k.collection, k.orientation, k.review_id, c.film_id
  FROM (SELECT DISTINCT collection, orientation, review_id FROM keyed WHERE review_id IS NOT NULL) k
  LEFT JOIN chosen c USING (collection, orientation, review_id) WHERE c.genres IS NULL OR c.genres = ['NA']
), film AS (
  SELECT film_id, list_sort(list_distinct(flatten(list(genres)))) AS genres FROM decoded
  WHERE film_id IS NOT NULL AND genres <> ['NA'] GROUP BY film_id
), felt AS (
  SELECT collection, orientation, review_id, entity FROM mentions GROUP BY ALL HAVING abs(avg(sentiment)) > 0.3
), guess AS (
  SELECT collection, orientation, review_id, genre FROM (
    SELECT *, row_number() OVER (PARTITION BY collection, orientation, review_id ORDER BY s DESC, genre) AS rn FROM (
      SELECT f.collection, f.orientation, f.review_id, t.genre, round(sum(t.idf * t.theta), 10) AS s
      FROM felt f JOIN theta t USING (entity) WHERE t.genre <> 'NA' GROUP BY ALL)) WHERE rn = 1
)
SELECT l.collection, l.orientation, l.review_id, l.film_id,
       CASE WHEN f.genres IS NOT NULL THEN 'film' WHEN g.genre IS NOT NULL THEN 'classifier' ELSE 'none' END AS source,
       coalesce(f.genres, CASE WHEN g.genre IS NOT NULL THEN [g.genre] END, []) AS genres
FROM lacking l LEFT JOIN film f ON f.film_id = l.film_id
LEFT JOIN guess g ON g.collection = l.collection AND g.orientation = l.orientation AND g.review_id = l.review_id
