-- The fitted Naive Bayes table: theta of every training genre and vocabulary entity.
WITH RECURSIVE
-- include: facts_ctes
-- include: nb_ctes
SELECT genre, genre_id, entity, idf, weight, theta FROM theta
