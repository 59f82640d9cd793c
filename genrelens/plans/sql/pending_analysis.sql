-- Texts that still need an analyzer call and why.
WITH texts AS (
  SELECT path AS review_path, CAST(NULL AS BIGINT) AS query_id, CAST(NULL AS INTEGER) AS text_no, text, mtime
  FROM review_files
  UNION ALL
  SELECT NULL, query_id, text_no, any_value(text), NULL FROM query_texts GROUP BY query_id, text_no
), per AS (
  SELECT review_path, query_id, text_no, count(*) AS attempts,
         max(called_at) FILTER (WHERE status = 'OK') AS last_ok,
         arg_max(status, (called_at, call_id)) AS last_status
  FROM analyzer_calls GROUP BY ALL
), j AS (
  SELECT t.*, p.attempts, p.last_ok, p.last_status FROM texts t LEFT JOIN per p
    ON t.review_path IS NOT DISTINCT FROM p.review_path AND t.query_id IS NOT DISTINCT FROM p.query_id
   AND t.text_no IS NOT DISTINCT FROM p.text_no
), r AS (
  SELECT *, CASE
    WHEN attempts IS NULL AND regexp_full_match(coalesce(text, ''), '[ \t\n\r\f\v]*') THEN 'blank'
    WHEN attempts IS NULL THEN 'never_called'
    WHEN last_ok IS NOT NULL AND mtime IS NOT NULL AND mtime > last_ok THEN 'changed'
    WHEN last_ok IS NULL AND last_status <> 'INVALID_ARGUMENT' THEN 'failed' END AS reason
  FROM j
)
SELECT review_path, query_id, text_no, reason, coalesce(attempts, 0) AS attempts FROM r WHERE reason IS NOT NULL
