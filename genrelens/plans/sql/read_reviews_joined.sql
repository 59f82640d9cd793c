-- The first hundred files of reviews/pos by review id, lines joined by single spaces.
WITH RECURSIVE
-- include: mention_ctes
chosen AS (
  SELECT k.review_id, k.path, f.text FROM keyed k JOIN review_files f USING (path)
  WHERE k.collection = 'reviews' AND k.orientation = 'pos'
  ORDER BY k.review_id, k.path LIMIT 100
)
SELECT review_id AS doc_id, path,
       regexp_replace(regexp_replace(text, '(\r\n|\n)$', ''), '\r\n|\n|\r', ' ', 'g') AS text
FROM chosen
