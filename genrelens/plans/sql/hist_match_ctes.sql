-- Every profile row whose entity a query mentions, with both histograms and their smoothed weighted Jaccard.
-- include: query_ctes
-- include: prof_ctes
qhist AS (
  SELECT query_id, entity,
         [count_if(sentiment BETWEEN -5 AND 5 AND least(floor(2 * sentiment) + 10, 19) = 0),
          count_if(sentiment BETWEEN -5 AND 5 AND least(floor(2 * sentiment) + 10, 19) = 1),
          count_if(sentiment BETWEEN -5 AND 5 AND least(floor(2 * sentiment) + 10, 19) = 2),
          count_if(sentiment BETWEEN -5 AND 5 AND least(floor(2 * sentiment) + 10, 19) = 3),
          count_if(sentiment BETWEEN -5 AND 5 AND least(floor(2 * sentiment) + 10, 19) = 4),
          count_if(sentiment BETWEEN -5 AND 5 AND least(floor(2 * sentiment) + 10, 19) = 5),
          count_if(sentiment BETWEEN -5 AND 5 AND least(floor(2 * sentiment) + 10, 19) = 6),
          count_if(sentiment BETWEEN -5 AND 5 AND least(floor(2 * sentiment) + 10, 19) = 7),
          count_if(sentiment BETWEEN -5 AND 5 AND least(floor(2 * sentiment) + 10, 19) = 8),
          count_if(sentiment BETWEEN -5 AND 5 AND least(floor(2 * sentiment) + 10, 19) = 9),
          count_if(sentiment BETWEEN -5 AND 5 AND least(floor(2 * sentiment) + 10, 19) = 10),
          count_if(sentiment BETWEEN -5 AND 5 AND least(floor(2 * sentiment) + 10, 19) = 11),
          count_if(sentiment BETWEEN -5 AND 5 AND least(floor(2 * sentiment) + 10, 19) = 12),
          count_if(sentiment BETWEEN -5 AND 5 AND least(floor(2 * sentiment) + 10, 19) = 13),
          count_if(sentiment BETWEEN -5 AND 5 AND least(floor(2 * sentiment) + 10, 19) = 14),
          count_if(sentiment BETWEEN -5 AND 5 AND least(floor(2 * sentiment) + 10, 19) = 15),
          count_if(sentiment BETWEEN -5 AND 5 AND least(floor(2 * sentiment) + 10, 19) = 16),
          count_if(sentiment BETWEEN -5 AND 5 AND least(floor(2 * sentiment) + 10, 19) = 17),
          count_if(sentiment BETWEEN -5 AND 5 AND least(floor(2 * sentiment) + 10, 19) = 18),
          count_if(sentiment BETWEEN -5 AND 5 AND least(floor(2 * sentiment) + 10, 19) = 19)] AS tst_hist
  FROM query_mentions GROUP BY query_id, entity
), hmatch AS (
  SELECT q.query_id, p.collection, p.orientation, p.genre, p.entity, p.tfidf, p.sent_hist, q.tst_hist,
         (1.0 + list_sum(list_transform(range(1, least(len(p.sent_hist), len(q.tst_hist)) + 1),
                                        lambda i: least(p.sent_hist[i], q.tst_hist[i]))))
       / (1.0 + list_sum(list_transform(range(1, least(len(p.sent_hist), len(q.tst_hist)) + 1),
                                        lambda i: greatest(p.sent_hist[i], q.tst_hist[i])))) AS similarity
  FROM prof p JOIN qhist q USING (entity)
)
