-- The i-th review of a folder by id beside the i-th line of its label file by line number.
WITH RECURSIVE
-- include: mention_ctes
rev AS (
  SELECT collection, orientation, review_id,
         row_number() OVER (PARTITION BY collection, orientation ORDER BY review_id, path) AS position
  FROM keyed
), lab AS (
  SELECT collection, orientation, line_no, review_index,
         row_number() OVER (PARTITION BY collection, orientation ORDER BY line_no, review_index NULLS FIRST,
                            film_id NULLS FIRST, genre NULLS FIRST, label_file) AS position
  FROM (SELECT *, CASE WHEN contains(label_file, '_train_') THEN 'reviews'
                       WHEN contains(label_file, '_test_') THEN 'test_reviews' END AS collection,
               nullif(regexp_extract(label_file, '_(pos|neg)([._]|$)', 1), '') AS orientation
        FROM label_rows)
  WHERE collection IS NOT NULL AND orientation IS NOT NULL
), cnt AS (
  SELECT coalesce(r.collection, l.collection) AS collection, coalesce(r.orientation, l.orientation) AS orientation,
         coalesce(r.n, 0) = coalesce(l.n, 0) AS counts_equal
  FROM (SELECT collection, orientation, count(*) AS n FROM rev GROUP BY ALL) r
  FULL JOIN (SELECT collection, orientation, count(*) AS n FROM lab GROUP BY ALL) l
    ON r.collection = l.collection AND r.orientation = l.orientation
)
SELECT coalesce(r.collection, l.collection) AS collection, coalesce(r.orientation, l.orientation) AS orientation,
       coalesce(r.position, l.position) AS position, r.review_id, l.line_no, l.review_index, c.counts_equal,
       coalesce(r.review_id = l.review_index, false) AS index_agrees
FROM rev r FULL JOIN lab l ON r.collection = l.collection AND r.orientation = l.orientation AND r.position = l.position
LEFT JOIN cnt c ON c.collection = coalesce(r.collection, l.collection)
               AND c.orientation = coalesce(r.orientation, l.orientation)
