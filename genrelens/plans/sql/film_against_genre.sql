-- Mean sentiment of each entity in a film's reviews, beside its mean in all reviews of the genre.
WITH RECURSIVE
-- include: facts_ctes
films AS (
  SELECT collection, orientation, review_index AS review_id, film_id FROM (
    SELECT *, row_number() OVER (PARTITION BY collection, orientation, review_index ORDER BY line_no, payload, film_id) AS rn
    FROM decoded WHERE collection IS NOT NULL AND orientation IS NOT NULL AND review_index IS NOT NULL)
  WHERE rn = 1
), own AS (
  SELECT film_id, genre, entity, avg(sentiment) AS film_avg, count(*) AS film_mentions
  FROM facts JOIN films USING (collection, orientation, review_id) WHERE film_id IS NOT NULL GROUP BY ALL
), usual AS (
  SELECT genre, entity, avg(sentiment) AS genre_avg, count(*) AS genre_mentions FROM facts GROUP BY ALL
)
SELECT film_id, genre, entity, film_avg, film_mentions, genre_avg, genre_mentions, round(film_avg - genre_avg, 6) AS gap
FROM own JOIN usual USING (genre, entity)
