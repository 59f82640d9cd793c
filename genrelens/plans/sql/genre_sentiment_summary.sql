-- Count, reviews, sum, mean, deviation, range and histogram of each genre's facts.
WITH RECURSIVE
-- include: facts_ctes
SELECT collection, orientation, genre, count(*) AS facts, count(DISTINCT review_id) AS reviews,
       sum(sentiment) AS sum_sent, avg(sentiment) AS avg_sent,
       coalesce(CASE WHEN isnan(stddev_samp(sentiment)) THEN NULL ELSE stddev_samp(sentiment) END, 0.0) AS std_sent,
       min(sentiment) AS min_sent, max(sentiment) AS max_sent,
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
