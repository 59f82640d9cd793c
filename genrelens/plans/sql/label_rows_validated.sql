-- Every stored label line with its copy number, validity and reasons.
WITH RECURSIVE
-- include: label_ctes
stored AS (
  SELECT l.label_file, l.line_no, l.review_index, l.film_id, l.genre AS payload,
         CAST(row_number() OVER (PARTITION BY l.label_file, l.line_no, l.review_index, l.film_id, l.genre) AS INTEGER)
           AS copy_no
  FROM label_rows l
), dec AS (
  SELECT label_file, line_no, review_index, film_id, payload, genres FROM decoded
), r AS (
  SELECT s.*,
    list_filter([
      CASE WHEN s.copy_no > 1 THEN 'duplicate_line' END,
      CASE WHEN s.review_index IS NULL OR s.review_index < 1 THEN 'no_index' END,
      CASE WHEN s.film_id IS NULL OR NOT regexp_full_match(s.film_id, '[0-9]{7}') THEN 'bad_film_id' END,
      CASE WHEN s.payload IS NULL OR s.payload IN ('', 'b''''', 'b""') THEN 'no_payload' END,
      CASE WHEN NOT (s.payload IS NULL OR s.payload IN ('', 'b''''', 'b""')) AND d.genres = ['NA']
           THEN 'bad_payload' END,
      CASE WHEN s.label_file IS NULL OR NOT regexp_full_match(s.label_file, 'genres_(train|test)_urls_(pos|neg)\.csv')
           THEN 'unknown_file' END], lambda x: x IS NOT NULL) AS reasons
  FROM stored s LEFT JOIN dec d
    ON d.label_file IS NOT DISTINCT FROM s.label_file AND d.line_no IS NOT DISTINCT FROM s.line_no
   AND d.review_index IS NOT DISTINCT FROM s.review_index AND d.film_id IS NOT DISTINCT FROM s.film_id
   AND d.payload IS NOT DISTINCT FROM s.payload
)
SELECT label_file, line_no, review_index, film_id, payload, copy_no, len(reasons) = 0 AS valid, reasons FROM r
