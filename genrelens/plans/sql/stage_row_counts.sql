-- Rows per stage, per genre and for the whole collection and orientation.
WITH RECURSIVE
-- include: prof_ctes
parts AS (
  SELECT 'facts' AS stage, collection, orientation, genre, count(*) AS rows FROM facts GROUP BY ALL
  UNION ALL SELECT 'groups', collection, orientation, genre, count(*) FROM st GROUP BY ALL
  UNION ALL SELECT 'strong_groups', collection, orientation, genre, count_if(abs(avg_sent) > 0.3) FROM st GROUP BY ALL
  UNION ALL SELECT 'profiles', collection, orientation, genre, count(*) FROM prof GROUP BY ALL
)
SELECT 'mentions' AS stage, collection, orientation, CAST(NULL AS VARCHAR) AS genre, count(*) AS rows
FROM mentions GROUP BY ALL
UNION ALL SELECT stage, collection, orientation, genre, rows FROM parts
UNION ALL SELECT stage, collection, orientation, NULL, sum(rows) FROM parts GROUP BY stage, collection, orientation
