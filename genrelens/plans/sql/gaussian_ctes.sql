-- Similarity of N(m1, s1) and N(m2, s2) for every row of a 'pairs' table (rid, m1, s1, m2, s2):
-- 1 - |m1 - m2| when a deviation is 0, else the area under the lower density on [-10, 10], as the
-- masses of three curves on the segments split by the clamped crossings of the two densities.
-- The normal CDF is Hart's double-precision rational approximation (constants as published by West).
co AS (
  SELECT rid, m1, s1, m2, s2, (s1 = 0 OR s2 = 0) AS degen,
         CASE WHEN s1 <> 0 AND s2 <> 0 THEN 1 / (2 * s1 * s1) - 1 / (2 * s2 * s2) END AS qa,
         CASE WHEN s1 <> 0 AND s2 <> 0 THEN m2 / (s2 * s2) - m1 / (s1 * s1) END AS qb,
         CASE WHEN s1 <> 0 AND s2 <> 0 THEN m1 * m1 / (2 * s1 * s1) - m2 * m2 / (2 * s2 * s2) - ln(s2 / s1) END AS qc
  FROM pairs
), rt AS (
  SELECT *, -(qb + CASE WHEN qb < 0 THEN -1 ELSE 1 END * sqrt(greatest(qb * qb - 4 * qa * qc, 0))) / 2 AS q FROM co
), seg AS (
  SELECT *, CASE WHEN qa <> 0 THEN q / qa END AS r1,
         CASE WHEN qa <> 0 THEN CASE WHEN q <> 0 THEN qc / q ELSE 0 END END AS r2,
         CASE WHEN qa = 0 AND qb <> 0 THEN -qc / qb END AS x0
  FROM rt
), pts AS (
  SELECT *,
    CASE WHEN qa <> 0 THEN least(greatest(least(r1, r2), -10), 10)
         WHEN qb <> 0 THEN least(greatest(x0, -10), 10) ELSE 10 END AS p1,
    CASE WHEN qa <> 0 THEN least(greatest(greatest(r1, r2), -10), 10)
         WHEN qb <> 0 THEN least(greatest(x0, -10), 10) ELSE 10 END AS p2,
    CASE WHEN qa <> 0 THEN CASE WHEN s1 < s2 THEN 1 ELSE 2 END
         WHEN qb <> 0 THEN CASE WHEN m1 > m2 THEN 1 ELSE 2 END ELSE 1 END AS ca,
    CASE WHEN qa <> 0 THEN CASE WHEN s1 < s2 THEN 2 ELSE 1 END
         WHEN qb <> 0 THEN CASE WHEN m1 > m2 THEN 1 ELSE 2 END ELSE 1 END AS cb,
    CASE WHEN qa <> 0 THEN CASE WHEN s1 < s2 THEN 1 ELSE 2 END
         WHEN qb <> 0 THEN CASE WHEN m1 > m2 THEN 2 ELSE 1 END ELSE 1 END AS cc
  FROM seg WHERE NOT degen
), zs AS (
  SELECT rid,
    unnest([(-10 - CASE ca WHEN 1 THEN m1 ELSE m2 END) / CASE ca WHEN 1 THEN s1 ELSE s2 END,
            (p1 - CASE ca WHEN 1 THEN m1 ELSE m2 END) / CASE ca WHEN 1 THEN s1 ELSE s2 END,
            (p1 - CASE cb WHEN 1 THEN m1 ELSE m2 END) / CASE cb WHEN 1 THEN s1 ELSE s2 END,
            (p2 - CASE cb WHEN 1 THEN m1 ELSE m2 END) / CASE cb WHEN 1 THEN s1 ELSE s2 END,
            (p2 - CASE cc WHEN 1 THEN m1 ELSE m2 END) / CASE cc WHEN 1 THEN s1 ELSE s2 END,
            (10 - CASE cc WHEN 1 THEN m1 ELSE m2 END) / CASE cc WHEN 1 THEN s1 ELSE s2 END]) AS z,
    unnest([-1, 1, -1, 1, -1, 1]) AS sgn
  FROM pts
), za AS (
  SELECT rid, z, sgn, abs(z) AS a, exp(-abs(z) * abs(z) / 2) AS e FROM zs
), phi AS (
  SELECT rid, sgn,
    CASE WHEN z > 0 THEN 1 - t ELSE t END AS p
  FROM (SELECT rid, z, sgn,
    CASE WHEN a > 37 THEN 0
         WHEN a < 7.07106781186547 THEN
           e * ((((((0.0352624965998911 * a + 0.700383064443688) * a + 6.37396220353165) * a + 33.912866078383) * a
                  + 112.079291497871) * a + 221.213596169931) * a + 220.206867912376)
             / (((((((0.0883883476483184 * a + 1.75566716318264) * a + 16.064177579207) * a + 86.7807322029461) * a
                  + 296.564248779674) * a + 637.333633378831) * a + 793.826512519948) * a + 440.413735824752)
         ELSE e / (a + 1 / (a + 2 / (a + 3 / (a + 4 / (a + 0.65))))) / 2.506628274631 END AS t
    FROM za)
), gauss_sim AS (
  SELECT c.rid, CASE WHEN c.degen THEN 1 - abs(c.m1 - c.m2) ELSE o.s END AS similarity
  FROM co c LEFT JOIN (SELECT rid, sum(sgn * p) AS s FROM phi GROUP BY rid) o USING (rid)
)
