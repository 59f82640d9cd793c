-- The mentions store after merging every later call: the current mentions with their call.
WITH RECURSIVE
-- include: mention_ctes
SELECT k.collection, k.orientation, k.review_id, e.entity_pos, e.name, lem.lemma AS entity,
       (CASE WHEN e.score IS NULL OR isnan(e.score) THEN 0 ELSE e.score END)
     * (CASE WHEN e.magnitude IS NULL OR isnan(e.magnitude) THEN 0 ELSE e.magnitude END) AS sentiment,
       c.call_id
FROM keyed k JOIN cur c ON c.review_path = k.path JOIN ents e ON e.call_id = c.call_id
JOIN lem ON lem.form = trim(regexp_replace(lower(e.name), '[^a-z ]', '', 'g'))
