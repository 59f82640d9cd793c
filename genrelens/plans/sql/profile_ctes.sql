-- Per-entity statistics, genre counts and the capped vocabulary of every group.
st AS (
  SELECT collection, orientation, genre, entity, count(*) AS tf, avg(sentiment) AS avg_sent,
         stddev_samp(sentiment) AS std_raw, count(*) AS num_sents,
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
          count_if(sentiment BETWEEN -5 AND 5 AND least(floor(2 * sentiment) + 10, 19) = 19)] AS sent_hist
  FROM facts GROUP BY ALL
), n AS (
  SELECT collection, orientation, count(DISTINCT genre) AS n_genres FROM st GROUP BY ALL
), tot AS (
  SELECT collection, orientation, entity, sum(tf) AS total, count(*) AS df FROM st GROUP BY ALL
), v AS (
  SELECT *, row_number() OVER (PARTITION BY collection, orientation ORDER BY total DESC, entity) - 1 AS vocab_index
  FROM tot
)
