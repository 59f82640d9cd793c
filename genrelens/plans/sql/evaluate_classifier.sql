-- Weighted F1 and accuracy of Naive Bayes on the pos genre bags of the training and test reviews.
WITH RECURSIVE
-- include: facts_ctes
-- include: nb_ctes
bags AS (
  SELECT CASE collection WHEN 'reviews' THEN 'train' ELSE 'test' END AS split, genre, entity, count(*) AS tf
  FROM facts WHERE orientation = 'pos' AND collection IN ('reviews', 'test_reviews') GROUP BY ALL
), bgenres AS (
  SELECT DISTINCT split, genre FROM bags
), skipped AS (
  SELECT split, count(*) FILTER (WHERE genre NOT IN (SELECT genre FROM tgenres)) AS skipped FROM bgenres GROUP BY split
), known AS (
  SELECT * FROM bgenres WHERE genre IN (SELECT genre FROM tgenres)
), bc AS (
  SELECT b.split, b.genre AS true_genre, t.genre, sum(b.tf * v.idf * t.theta) AS s
  FROM bags b JOIN voc v USING (entity) JOIN theta t ON t.entity = b.entity GROUP BY ALL
), bs AS (
  SELECT k.split, k.genre AS true_genre, g.genre, -ln(tn.n) + coalesce(bc.s, 0.0) AS log_score
  FROM known k CROSS JOIN tgenres g CROSS JOIN tn
  LEFT JOIN bc ON bc.split = k.split AND bc.true_genre = k.genre AND bc.genre = g.genre
), pred AS (
  SELECT split, true_genre, genre AS pred FROM (
    SELECT *, row_number() OVER (PARTITION BY split, true_genre ORDER BY log_score DESC, genre) AS r FROM bs)
  WHERE r = 1
), per_true AS (
  SELECT split, true_genre AS g, count(*) AS actual, count(*) FILTER (WHERE true_genre = pred) AS tp
  FROM pred GROUP BY ALL
), per_pred AS (
  SELECT split, pred AS g, count(*) AS predicted FROM pred GROUP BY ALL
), f1 AS (
  SELECT t.split, t.actual, t.tp,
         CASE WHEN t.tp > 0 THEN 2.0 * t.tp / (t.actual + p.predicted) ELSE 0.0 END AS f1
  FROM per_true t LEFT JOIN per_pred p USING (split, g)
), summary AS (
  SELECT s.split, coalesce(sum(f1.actual), 0) AS rows, sum(f1.tp) AS correct, sum(f1.f1 * f1.actual) AS wf1,
         any_value(s.skipped) AS skipped
  FROM skipped s LEFT JOIN f1 USING (split) GROUP BY s.split
)
SELECT split, 'weighted_f1' AS metric, wf1 / rows AS value, rows, skipped FROM summary
UNION ALL
SELECT split, 'accuracy' AS metric, correct / rows AS value, rows, skipped FROM summary
