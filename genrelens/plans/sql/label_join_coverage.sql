-- Reviews without labels and labels without reviews, per collection and orientation.
WITH RECURSIVE
-- include: mention_ctes
-- include: label_ctes
rk AS (
  SELECT DISTINCT collection, orientation, review_id FROM keyed
), lk AS (
  SELECT collection, orientation, review_index AS review_id,
         arg_min(genres, (line_no, payload)) AS genres
  FROM decoded WHERE collection IS NOT NULL AND orientation IS NOT NULL AND review_index IS NOT NULL GROUP BY ALL
), both_sides AS (
  SELECT coalesce(r.collection, l.collection) AS collection, coalesce(r.orientation, l.orientation) AS orientation,
         r.review_id IS NOT NULL AS has_review, l.review_id IS NOT NULL AS has_label, l.genres
  FROM rk r FULL JOIN lk l USING (collection, orientation, review_id)
), per AS (
  SELECT collection, orientation, count_if(has_review) AS reviews, count_if(has_review AND has_label) AS labelled,
         count_if(has_label) AS label_keys, count_if(has_label AND NOT has_review) AS orphan_labels,
         count_if(has_review AND has_label AND genres = ['NA']) AS na_labels
  FROM both_sides GROUP BY ALL
), dups AS (
  SELECT collection, orientation, sum(n - 1) AS duplicate_lines FROM (
    SELECT CASE WHEN contains(label_file, '_train_') THEN 'reviews'
                WHEN contains(label_file, '_test_') THEN 'test_reviews' END AS collection,
           nullif(regexp_extract(label_file, '_(pos|neg)([._]|$)', 1), '') AS orientation, review_index, count(*) AS n
    FROM label_rows GROUP BY ALL)
  WHERE collection IS NOT NULL AND orientation IS NOT NULL AND review_index IS NOT NULL GROUP BY ALL
)
SELECT coalesce(p.collection, d.collection) AS collection, coalesce(p.orientation, d.orientation) AS orientation,
       coalesce(p.reviews, 0) AS reviews, coalesce(p.labelled, 0) AS labelled,
       coalesce(p.reviews, 0) - coalesce(p.labelled, 0) AS unlabelled_reviews, coalesce(p.label_keys, 0) AS label_keys,
       coalesce(p.orphan_labels, 0) AS orphan_labels, CAST(coalesce(d.duplicate_lines, 0) AS BIGINT) AS duplicate_lines,
       coalesce(p.na_labels, 0) AS na_labels
FROM per p FULL JOIN dups d USING (collection, orientation)
