-- Every profile row whose entity a query mentions, with the query's mean and deviation and their overlap.
-- include: query_ctes
-- include: prof_ctes
pairs AS (
  SELECT row_number() OVER () AS rid, q.query_id, p.collection, p.orientation, p.genre, p.entity, p.tfidf,
         p.avg_sent AS m1, p.std_sent AS s1, q.avg_sent AS m2, q.std_match AS s2
  FROM prof p JOIN qstats q USING (entity)
),
-- include: gaussian_ctes
gmatch AS (
  SELECT p.query_id, p.collection, p.orientation, p.genre, p.entity, p.tfidf, p.m1 AS avg_sent, p.s1 AS std_sent,
         p.m2 AS tst_avg_sent, p.s2 AS tst_std_sent, o.similarity
  FROM pairs p JOIN gauss_sim o USING (rid)
)
