SELECT model_name, printf('%s_%05d', split, split_index) AS image_id,
    CASE s.label WHEN 0 THEN 'false positive' ELSE 'false negative' END AS error,
    row_number() OVER (PARTITION BY model_name, s.label ORDER BY (2 * s.label - 1) * score, split_index) AS rank,
    score, hospital_id, device_id, mean_intensity, std_intensity, frac_black
FROM decided_scores s LEFT JOIN collection USING (split, split_index)
WHERE split = 'test' AND (score >= threshold) <> (s.label = 1)
