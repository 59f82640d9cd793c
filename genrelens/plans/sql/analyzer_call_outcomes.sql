-- Calls, failures, outcome, last error, current call, its entities and runs per analysed text.
WITH c AS (
  SELECT * FROM analyzer_calls WHERE review_path IS NOT NULL OR query_id IS NOT NULL
), per AS (
  SELECT review_path, query_id, text_no, count(*) AS calls, count(*) FILTER (WHERE status <> 'OK') AS failures,
         count(DISTINCT model_version) FILTER (WHERE status = 'OK') AS runs
  FROM c GROUP BY ALL
), err AS (
  SELECT review_path, query_id, text_no, status AS last_error FROM (
    SELECT *, row_number() OVER (PARTITION BY review_path, query_id, text_no ORDER BY called_at DESC, call_id DESC) rn
    FROM c WHERE status <> 'OK') WHERE rn = 1
), cur AS (
  SELECT review_path, query_id, text_no, call_id AS current_call_id FROM (
    SELECT *, row_number() OVER (PARTITION BY review_path, query_id, text_no ORDER BY called_at DESC, call_id DESC) rn
    FROM c WHERE status = 'OK') WHERE rn = 1
), ents AS (
  SELECT call_id, count(DISTINCT entity_pos) AS entities FROM analyzer_entities GROUP BY call_id
)
SELECT p.review_path, p.query_id, p.text_no, p.calls, p.failures,
       CASE WHEN cur.current_call_id IS NOT NULL THEN 'ok' ELSE 'failed' END AS outcome,
       err.last_error, cur.current_call_id,
       CASE WHEN cur.current_call_id IS NOT NULL THEN coalesce(ents.entities, 0) END AS entities,
       p.runs
FROM per p
LEFT JOIN err ON p.review_path IS NOT DISTINCT FROM err.review_path AND p.query_id IS NOT DISTINCT FROM err.query_id
             AND p.text_no IS NOT DISTINCT FROM err.text_no
LEFT JOIN cur ON p.review_path IS NOT DISTINCT FROM cur.review_path AND p.query_id IS NOT DISTINCT FROM cur.query_id
             AND p.text_no IS NOT DISTINCT FROM cur.text_no
LEFT JOIN ents ON ents.call_id = cur.current_call_id
