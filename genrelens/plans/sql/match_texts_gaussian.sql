-- Gaussian overlap of every query entity with every profile holding it.
WITH RECURSIVE
-- include: gaussian_match_ctes
SELECT * FROM gmatch
