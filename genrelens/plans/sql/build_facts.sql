-- Every mention paired with every distinct genre of its review (the facts stage).
WITH RECURSIVE
-- include: facts_ctes
SELECT * FROM facts
