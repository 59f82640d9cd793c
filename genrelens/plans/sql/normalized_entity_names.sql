-- Every raw entity name with its normalised and trimmed forms and its row count.
SELECT name,
       regexp_replace(lower(name), '[^a-z ]', '', 'g') AS normalized,
       trim(regexp_replace(lower(name), '[^a-z ]', '', 'g')) AS entity,
       count(*) AS rows
FROM (SELECT DISTINCT call_id, entity_pos, name FROM analyzer_entities)
GROUP BY name
