-- Each genre's bag as rows: tf per entity, the bag's total and its distinct entities.
WITH RECURSIVE
-- include: facts_ctes
-- include: profile_ctes
SELECT st.collection, st.orientation, st.genre, st.entity, st.tf,
       sum(st.tf) OVER (PARTITION BY st.collection, st.orientation, st.genre) AS entity_count,
       count(*) OVER (PARTITION BY st.collection, st.orientation, st.genre) AS bag_entities
FROM st
