-- similarity x tfidf of every Gaussian and histogram match.
WITH RECURSIVE
-- include: gaussian_match_ctes
-- include: hist_match_ctes
SELECT 'gaussian' AS method, query_id, collection, orientation, genre, entity, similarity, tfidf,
       similarity * tfidf AS weighted FROM gmatch
UNION ALL
SELECT 'histogram' AS method, query_id, collection, orientation, genre, entity, similarity, tfidf,
       similarity * tfidf AS weighted FROM hmatch
