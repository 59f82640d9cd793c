-- Per label file: distinct lines and lines whose payload decoded to ['NA'].
WITH RECURSIVE
-- include: label_ctes
SELECT label_file, count(*) AS lines, count_if(genres = ['NA']) AS na_lines FROM decoded GROUP BY label_file
