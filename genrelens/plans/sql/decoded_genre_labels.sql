-- Every distinct label line with its genre payload decoded; unreadable payloads give ['NA'].
WITH RECURSIVE
-- include: label_ctes
SELECT * FROM decoded
