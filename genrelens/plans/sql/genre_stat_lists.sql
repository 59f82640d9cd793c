-- Per genre, the aligned (entity, avg_sent, std_sent) of its strong entities, sorted by entity.
WITH RECURSIVE
-- include: prof_ctes
SELECT collection, orientation, genre, count(*) AS entities,
       list({'entity': entity, 'avg_sent': avg_sent, 'std_sent': std_sent} ORDER BY entity, avg_sent, std_sent) AS stats
FROM prof GROUP BY ALL
