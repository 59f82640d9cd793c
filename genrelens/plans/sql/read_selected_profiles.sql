-- Profiles of Drama and Comedy, orientation pos, collection reviews.
WITH RECURSIVE
-- include: prof_ctes
SELECT * FROM prof WHERE genre IN ('Drama', 'Comedy') AND orientation = 'pos' AND collection = 'reviews'
