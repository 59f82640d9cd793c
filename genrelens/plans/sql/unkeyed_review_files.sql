-- Review files whose names yield no review id.
WITH s AS (SELECT path, string_split(path, '/') AS seg FROM review_files)
SELECT path, seg[-1] AS file_name FROM s
WHERE len(seg) < 3 OR NOT regexp_matches(seg[-1], '^([0-9]+)_(.*)\.txt$')
   OR TRY_CAST(regexp_extract(seg[-1], '^([0-9]+)_(.*)\.txt$', 1) AS BIGINT) IS NULL
