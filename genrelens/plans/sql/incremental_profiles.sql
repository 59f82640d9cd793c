-- Genres whose profile rows change when the calls from 2026-04-01 on are added to the earlier ones.
WITH RECURSIVE
all_calls AS (
  SELECT * FROM analyzer_calls
),
-- include: prof_ctes
before_prof AS (
  SELECT * FROM (
    WITH RECURSIVE analyzer_calls AS (
      SELECT * FROM all_calls WHERE called_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
    ),
-- include-fresh: prof_ctes
    SELECT * FROM prof)
), cmp AS (
  SELECT coalesce(a.collection, b.collection) AS collection, coalesce(a.orientation, b.orientation) AS orientation,
         coalesce(a.genre, b.genre) AS genre, b.entity IS NOT NULL AS in_b, a.entity IS NOT NULL AS in_a,
         a.entity IS NULL OR b.entity IS NULL OR a.tf <> b.tf OR a.vocab_index <> b.vocab_index
           OR a.num_sents <> b.num_sents OR a.sent_hist <> b.sent_hist
           OR abs(a.tfidf - b.tfidf) > 1e-12 * greatest(abs(a.tfidf), abs(b.tfidf), 1)
           OR abs(a.avg_sent - b.avg_sent) > 1e-12 * greatest(abs(a.avg_sent), abs(b.avg_sent), 1)
           OR abs(a.std_sent - b.std_sent) > 1e-12 * greatest(abs(a.std_sent), abs(b.std_sent), 1) AS diff
  FROM prof a FULL JOIN before_prof b USING (collection, orientation, genre, entity)
)
SELECT collection, orientation, genre, count_if(in_b) AS rows_before, count_if(in_a) AS rows_after,
       bool_or(diff) AS changed
FROM cmp GROUP BY ALL
