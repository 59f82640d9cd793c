-- The profile store after writing every genre: the profile rows.
WITH RECURSIVE
-- include: prof_ctes
SELECT * FROM prof
