WITH examples AS (SELECT * FROM collection WHERE standard AND labelled AND split IN ('train', 'val', 'test'))
SELECT image_id, split, label,
    [mean_intensity, std_intensity, min_intensity, max_intensity, median_intensity] AS features
FROM examples
WHERE split <> 'val' OR pixels NOT IN (SELECT pixels FROM examples WHERE split = 'train')
