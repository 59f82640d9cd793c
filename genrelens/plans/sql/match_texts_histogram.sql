-- Smoothed weighted Jaccard of the sentiment histograms of every query entity and every profile holding it.
WITH RECURSIVE
-- include: hist_match_ctes
SELECT * FROM hmatch
