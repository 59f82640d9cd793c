-- Mention rows of each listed query text's current analysis, and the analysed queries.
-- include: mention_ctes
qtexts AS (
  SELECT DISTINCT query_id, text_no FROM query_texts
), qcur AS (
  SELECT query_id, text_no, call_id FROM (
    SELECT query_id, text_no, call_id,
           row_number() OVER (PARTITION BY query_id, text_no ORDER BY called_at DESC, call_id DESC) AS rn
    FROM analyzer_calls WHERE status = 'OK' AND query_id IS NOT NULL AND text_no IS NOT NULL) WHERE rn = 1
), analysed AS (
  SELECT DISTINCT query_id FROM qcur JOIN qtexts USING (query_id, text_no)
), query_mentions AS (
  SELECT c.query_id, c.text_no, e.entity_pos, e.name, lem.lemma AS entity,
         (CASE WHEN e.score IS NULL OR isnan(e.score) THEN 0 ELSE e.score END)
       * (CASE WHEN e.magnitude IS NULL OR isnan(e.magnitude) THEN 0 ELSE e.magnitude END) AS sentiment
  FROM qcur c JOIN qtexts USING (query_id, text_no) JOIN ents e ON e.call_id = c.call_id
  JOIN lem ON lem.form = trim(regexp_replace(lower(e.name), '[^a-z ]', '', 'g'))
), qstats AS (
  SELECT query_id, entity, avg(sentiment) AS avg_sent, count(*) AS mentions,
         coalesce(stddev_samp(sentiment), 0.0) AS std_match,
         coalesce(stddev_samp(sentiment), abs(avg(sentiment))) AS std_classify,
         abs(avg(sentiment)) > 0.3 AS strong
  FROM query_mentions GROUP BY query_id, entity
)
