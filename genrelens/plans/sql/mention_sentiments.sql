-- One sentiment per distinct analyzer entity row: score x magnitude, null or NaN factors as 0.
SELECT call_id, entity_pos,
       (CASE WHEN score IS NULL OR isnan(score) THEN 0 ELSE score END)
     * (CASE WHEN magnitude IS NULL OR isnan(magnitude) THEN 0 ELSE magnitude END) AS sentiment,
       (score IS NULL OR isnan(score) OR magnitude IS NULL OR isnan(magnitude)) AS defaulted
FROM (SELECT DISTINCT call_id, entity_pos, score, magnitude FROM analyzer_entities)
