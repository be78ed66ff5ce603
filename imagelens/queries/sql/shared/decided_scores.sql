-- The usable scores with their classifier's threshold.
SELECT s.*, coalesce(y.threshold, 0.5) AS threshold
FROM usable_scores s LEFT JOIN youden_threshold y USING (model_name)
