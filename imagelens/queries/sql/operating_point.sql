SELECT model_name, split, coalesce(y.threshold, 0.5) AS chosen_threshold, r.threshold AS point_threshold, fpr, tpr
FROM roc_curve r LEFT JOIN youden_threshold y USING (model_name)
QUALIFY row_number() OVER (
    PARTITION BY model_name, split
    ORDER BY CASE WHEN isfinite(chosen_threshold) THEN abs(point_threshold - chosen_threshold) END, point
) = 1
