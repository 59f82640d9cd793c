-- Collection, orientation, review id, rating, length and line count of every review file.
WITH s AS (SELECT path, text, string_split(path, '/') AS seg FROM review_files)
SELECT path,
       CASE WHEN len(seg) >= 3 THEN seg[-3] END AS collection,
       CASE WHEN len(seg) >= 2 THEN seg[-2] END AS orientation,
       CASE WHEN regexp_matches(seg[-1], '^([0-9]+)_(.*)\.txt$')
            THEN TRY_CAST(regexp_extract(seg[-1], '^([0-9]+)_(.*)\.txt$', 1) AS BIGINT) + 1 END AS review_id,
       CASE WHEN regexp_matches(seg[-1], '^([0-9]+)_([0-9]+)\.txt$')
            THEN TRY_CAST(regexp_extract(seg[-1], '^([0-9]+)_([0-9]+)\.txt$', 2) AS INTEGER) END AS rating,
       length(text) AS n_chars,
       CASE WHEN length(text) = 0 THEN 0 ELSE len(string_split(text, chr(10))) END AS lines
FROM s
