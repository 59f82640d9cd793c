-- Genre numbers of the training bags of each orientation: by frequency (one bag each), then by name.
WITH RECURSIVE
-- include: facts_ctes
SELECT orientation, genre, CAST(row_number() OVER (PARTITION BY orientation ORDER BY genre) - 1 AS INTEGER) AS genre_id
FROM (SELECT DISTINCT orientation, genre FROM facts WHERE collection = 'reviews')
