-- Lemma of every distinct normalised entity form: exception, else first suffix rule giving a noun, else itself.
WITH forms AS (
  SELECT DISTINCT trim(regexp_replace(lower(name), '[^a-z ]', '', 'g')) AS form FROM analyzer_entities
), exc AS (
  SELECT form, arg_min(lemma, lemma_rank) AS lemma FROM (SELECT DISTINCT * FROM lemma_exceptions) GROUP BY form
), cand AS (
  SELECT f.form, r.rule_no, left(f.form, length(f.form) - length(r.suffix)) || r.replacement AS result
  FROM forms f JOIN suffix_rules r ON ends_with(f.form, r.suffix)
), hit AS (
  SELECT c.form, arg_min(c.result, c.rule_no) AS lemma, min(c.rule_no) AS rule_no
  FROM cand c JOIN noun_index n ON n.lemma = c.result WHERE c.result <> '' GROUP BY c.form
)
SELECT f.form,
       coalesce(e.lemma, h.lemma, f.form) AS lemma,
       CASE WHEN e.lemma IS NOT NULL THEN 'exception' WHEN h.lemma IS NOT NULL THEN 'rule' ELSE 'none' END AS source,
       CASE WHEN e.lemma IS NULL THEN h.rule_no END AS rule_no
FROM forms f LEFT JOIN exc e USING (form) LEFT JOIN hit h USING (form)
