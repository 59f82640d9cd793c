-- Naive Bayes over the training bags (collection reviews, orientation pos) and its query scores.
-- include: facts_ctes
tst AS (
  SELECT genre, entity, count(*) AS tf FROM facts
  WHERE collection = 'reviews' AND orientation = 'pos' GROUP BY ALL
), tgenres AS (
  SELECT genre, CAST(row_number() OVER (ORDER BY genre) - 1 AS INTEGER) AS genre_id FROM (SELECT DISTINCT genre FROM tst)
), tn AS (
  SELECT count(*) AS n FROM tgenres
), ttot AS (
  SELECT entity, sum(tf) AS total, count(*) AS df FROM tst GROUP BY entity
), tvoc AS (
  SELECT entity, df, row_number() OVER (ORDER BY total DESC, entity) - 1 AS vi FROM ttot
), voc AS (
  SELECT v.entity, ln((tn.n + 1.0) / (v.df + 1.0)) AS idf FROM tvoc v, tn WHERE v.vi < 262144
), vsize AS (
  SELECT count(*) AS vs FROM voc
), tw AS (
  SELECT t.genre, t.entity, t.tf * v.idf AS w FROM tst t JOIN voc v USING (entity)
), wtot AS (
  SELECT genre, sum(w) AS wt FROM tw GROUP BY genre
), theta AS (
  SELECT g.genre, g.genre_id, v.entity, v.idf, coalesce(tw.w, 0.0) AS weight,
         ln((coalesce(tw.w, 0.0) + 1.0) / (coalesce(wtot.wt, 0.0) + vsize.vs)) AS theta
  FROM tgenres g CROSS JOIN voc v CROSS JOIN vsize
  LEFT JOIN tw ON tw.genre = g.genre AND tw.entity = v.entity
  LEFT JOIN wtot ON wtot.genre = g.genre
)
