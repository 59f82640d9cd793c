-- Mention rows of each review's current analysis, as common table expressions.
files AS (
  SELECT path, string_split(path, '/') AS seg FROM review_files
), keyed AS (
  SELECT path, seg[-3] AS collection, seg[-2] AS orientation,
         TRY_CAST(regexp_extract(seg[-1], '^([0-9]+)_(.*)\.txt$', 1) AS BIGINT) + 1 AS review_id
  FROM files
  WHERE len(seg) >= 3 AND regexp_matches(seg[-1], '^([0-9]+)_(.*)\.txt$')
), cur AS (
  SELECT review_path, call_id FROM (
    SELECT review_path, call_id,
           row_number() OVER (PARTITION BY review_path ORDER BY called_at DESC, call_id DESC) AS rn
    FROM analyzer_calls WHERE status = 'OK' AND review_path IS NOT NULL) WHERE rn = 1
), ents AS (
  SELECT DISTINCT call_id, entity_pos, name, score, magnitude FROM analyzer_entities
), m AS (
  SELECT k.collection, k.orientation, k.review_id, e.entity_pos, e.name,
         trim(regexp_replace(lower(e.name), '[^a-z ]', '', 'g')) AS form,
         (CASE WHEN e.score IS NULL OR isnan(e.score) THEN 0 ELSE e.score END)
       * (CASE WHEN e.magnitude IS NULL OR isnan(e.magnitude) THEN 0 ELSE e.magnitude END) AS sentiment
  FROM keyed k JOIN cur c ON c.review_path = k.path JOIN ents e ON e.call_id = c.call_id
), forms AS (
  SELECT DISTINCT trim(regexp_replace(lower(name), '[^a-z ]', '', 'g')) AS form FROM analyzer_entities
), exc AS (
  SELECT form, arg_min(lemma, lemma_rank) AS lemma FROM (SELECT DISTINCT * FROM lemma_exceptions) GROUP BY form
), cand AS (
  SELECT f.form, r.rule_no, left(f.form, length(f.form) - length(r.suffix)) || r.replacement AS result
  FROM forms f JOIN suffix_rules r ON ends_with(f.form, r.suffix)
), hit AS (
  SELECT c.form, arg_min(c.result, c.rule_no) AS lemma
  FROM cand c JOIN noun_index n ON n.lemma = c.result WHERE c.result <> '' GROUP BY c.form
), lem AS (
  SELECT f.form, coalesce(e.lemma, h.lemma, f.form) AS lemma
  FROM forms f LEFT JOIN exc e USING (form) LEFT JOIN hit h USING (form)
), mentions AS (
  SELECT m.collection, m.orientation, m.review_id, m.entity_pos, m.name, lem.lemma AS entity, m.sentiment
  FROM m JOIN lem USING (form)
)
