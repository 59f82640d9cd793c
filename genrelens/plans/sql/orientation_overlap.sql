-- Gaussian overlap of each entity's pos and neg profile within a genre.
WITH RECURSIVE
-- include: prof_ctes
pairs AS (
  SELECT row_number() OVER () AS rid, p.collection, p.genre, p.entity,
         p.avg_sent AS m1, p.std_sent AS s1, n.avg_sent AS m2, n.std_sent AS s2
  FROM prof p JOIN prof n ON n.collection = p.collection AND n.genre = p.genre AND n.entity = p.entity
  WHERE p.orientation = 'pos' AND n.orientation = 'neg'
),
-- include: gaussian_ctes
SELECT p.collection, p.genre, p.entity, p.m1 AS pos_avg, p.s1 AS pos_std, p.m2 AS neg_avg, p.s2 AS neg_std,
       p.m1 - p.m2 AS mean_gap, o.similarity
FROM pairs p JOIN gauss_sim o USING (rid)
