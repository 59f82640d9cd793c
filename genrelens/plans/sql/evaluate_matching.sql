-- How often the pos and neg profiles of a test review's genres tell its orientation, by both similarities.
WITH RECURSIVE
-- include: prof_ctes
truth AS (
  SELECT DISTINCT orientation AS own, review_id, genre FROM facts WHERE collection = 'test_reviews'
), felt AS (
  SELECT orientation AS own, review_id, entity, avg(sentiment) AS m, coalesce(stddev_samp(sentiment), 0.0) AS s, list(sentiment) AS l
  FROM mentions WHERE collection = 'test_reviews' GROUP BY ALL
), pairs AS (
  SELECT row_number() OVER () AS rid, t.own, t.review_id, t.genre, p.orientation AS side, p.tfidf, p.sent_hist, f.l,
         p.avg_sent AS m1, p.std_sent AS s1, f.m AS m2, f.s AS s2
  FROM truth t JOIN felt f USING (own, review_id) JOIN prof p ON p.collection = 'reviews' AND p.genre = t.genre AND p.entity = f.entity
),
-- include: gaussian_ctes
hists AS (
  SELECT rid, sent_hist AS a, list_transform(range(20), lambda b: len(list_filter(l, lambda x: x BETWEEN -5 AND 5 AND least(floor(2 * x) + 10, 19) = b))) AS b
  FROM pairs
), sims AS (
  SELECT 'gaussian' AS method, rid, similarity FROM gauss_sim
  UNION ALL
  SELECT 'histogram', rid, (1.0 + list_sum(list_transform(range(1, 21), lambda i: least(a[i], b[i]))))
                         / (1.0 + list_sum(list_transform(range(1, 21), lambda i: greatest(a[i], b[i])))) FROM hists
), scores AS (
  SELECT method, own, review_id, genre, side, round(sum(similarity * tfidf) / sum(tfidf), 9) AS score
  FROM sims JOIN pairs USING (rid) GROUP BY ALL HAVING sum(tfidf) > 0
), told AS (
  SELECT p.method, p.own, p.review_id, p.genre, CASE WHEN p.score > n.score THEN 'pos' ELSE 'neg' END AS told
  FROM scores p JOIN scores n USING (method, own, review_id, genre) WHERE p.side = 'pos' AND n.side = 'neg' AND p.score <> n.score
)
SELECT m.method, t.own AS orientation, t.genre, count(*) AS reviews, count(*) - count(d.told) AS undecided,
       count(*) FILTER (d.told = t.own) AS correct, count(*) FILTER (d.told = t.own) / nullif(count(d.told), 0) AS accuracy
FROM truth t CROSS JOIN (VALUES ('gaussian'), ('histogram')) m(method)
LEFT JOIN told d ON d.method = m.method AND d.own = t.own AND d.review_id = t.review_id AND d.genre = t.genre
GROUP BY ALL
