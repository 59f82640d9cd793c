-- Older profile: untrimmed, unlemmatised entities folded within a review, a mean per genre, TF-IDF, no filter.
WITH RECURSIVE
-- include: mention_ctes
-- include: label_ctes
raw AS (
  SELECT k.collection, k.orientation, k.review_id, e.entity_pos,
         regexp_replace(lower(e.name), '[^a-z ]', '', 'g') AS entity,
         (CASE WHEN e.score IS NULL OR isnan(e.score) THEN 0 ELSE e.score END)
       * (CASE WHEN e.magnitude IS NULL OR isnan(e.magnitude) THEN 0 ELSE e.magnitude END) AS sentiment
  FROM keyed k JOIN cur c ON c.review_path = k.path JOIN ents e ON e.call_id = c.call_id
), merged AS (
  SELECT collection, orientation, review_id, entity,
         list_reduce(list(sentiment ORDER BY entity_pos), lambda acc, x: (acc + x) / 2) AS sentiment
  FROM raw GROUP BY ALL
), rl AS (
  SELECT collection, orientation, review_index AS review_id, list_distinct(arg_min(genres, (line_no, payload))) AS genres
  FROM decoded WHERE collection IS NOT NULL AND orientation IS NOT NULL AND review_index IS NOT NULL GROUP BY ALL
), lf AS (
  SELECT m.collection, m.orientation, unnest(r.genres) AS genre, m.entity, m.sentiment
  FROM merged m JOIN rl r USING (collection, orientation, review_id)
), s AS (
  SELECT collection, orientation, genre, entity, count(*) AS tf, avg(sentiment) AS sentiment FROM lf GROUP BY ALL
), ng AS (
  SELECT collection, orientation, count(DISTINCT genre) AS n FROM s GROUP BY ALL
), tot AS (
  SELECT collection, orientation, entity, sum(tf) AS total, count(*) AS df FROM s GROUP BY ALL
), vv AS (
  SELECT *, row_number() OVER (PARTITION BY collection, orientation ORDER BY total DESC, entity) - 1 AS vi FROM tot
)
SELECT s.collection, s.orientation, s.genre, s.entity, s.tf * ln((ng.n + 1.0) / (vv.df + 1.0)) AS tfidf,
       CAST(vv.vi AS INTEGER) AS vocab_index, s.sentiment
FROM s JOIN vv USING (collection, orientation, entity) JOIN ng USING (collection, orientation)
WHERE vv.vi < 262144
