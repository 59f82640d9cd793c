-- Distinct genres per collection and orientation with the label lines and films carrying each.
WITH RECURSIVE
-- include: label_ctes
SELECT collection, orientation, genre, lower(genre) AS genre_lower, count(*) AS label_lines,
       count(DISTINCT film_id) AS films
FROM (SELECT collection, orientation, film_id, unnest(list_distinct(genres)) AS genre,
             label_file, line_no, review_index, payload FROM decoded)
GROUP BY ALL
