-- Precision and recall of the genre classifier on single test reviews.
WITH RECURSIVE
-- include: nb_ctes
truth AS (
  SELECT DISTINCT orientation, review_id, genre FROM facts WHERE collection = 'test_reviews'
), felt AS (
  SELECT orientation, review_id, entity FROM mentions WHERE collection = 'test_reviews'
  GROUP BY ALL HAVING abs(avg(sentiment)) > 0.3
), part AS (
  SELECT orientation, review_id, t.genre, sum(t.idf * t.theta) AS s FROM felt JOIN theta t USING (entity) GROUP BY ALL
), logs AS (
  SELECT r.orientation, r.review_id, g.genre, coalesce(p.s, 0.0) AS s
  FROM (SELECT DISTINCT orientation, review_id FROM truth) r CROSS JOIN tgenres g
  LEFT JOIN part p ON p.orientation = r.orientation AND p.review_id = r.review_id AND p.genre = g.genre
), chances AS (
  SELECT *, exp(s - max(s) OVER w) AS e FROM logs WINDOW w AS (PARTITION BY orientation, review_id)
), guesses AS (
  SELECT orientation, review_id, genre AS guess FROM (
    SELECT *, row_number() OVER (PARTITION BY orientation, review_id ORDER BY e DESC, genre) AS rn FROM chances) WHERE rn = 1
), judged AS (
  SELECT *, EXISTS (SELECT 1 FROM truth t WHERE t.orientation = g.orientation AND t.review_id = g.review_id AND t.genre = g.guess) AS hit
  FROM guesses g
), counts AS (
  SELECT orientation, genre, sum(t) AS reviews, sum(p) AS predicted, sum(c) AS correct FROM (
    SELECT orientation, genre, 1 AS t, 0 AS p, 0 AS c FROM truth
    UNION ALL SELECT orientation, guess, 0, 1, CAST(hit AS INTEGER) FROM judged
    UNION ALL SELECT orientation, NULL, 1, 1, CAST(hit AS INTEGER) FROM judged) GROUP BY ALL
)
SELECT orientation, genre, CAST(reviews AS BIGINT) AS reviews, CAST(predicted AS BIGINT) AS predicted, CAST(correct AS BIGINT) AS correct,
       correct / nullif(predicted, 0) AS precision, correct / nullif(reviews, 0) AS recall
FROM counts
