WITH leaked AS (
    SELECT split, split_index FROM images WHERE pixels IN (SELECT pixels FROM images WHERE split = 'train')
),
validation AS (SELECT * FROM usable_scores ANTI JOIN leaked USING (split, split_index) WHERE split = 'val'),
gains AS (
    SELECT model_name, score,
        sum(label) OVER above * sum(1 - label) OVER model - sum(1 - label) OVER above * sum(label) OVER model AS gain,
        count(DISTINCT label) OVER model AS n_classes
    FROM validation
    WINDOW model AS (PARTITION BY model_name), above AS (PARTITION BY model_name ORDER BY score DESC)
),
chosen AS (
    SELECT model_name, CASE WHEN max(gain) > 0 THEN max({'gain': gain, 'at': score}).at ELSE 'inf' END AS threshold
    FROM gains
    WHERE n_classes = 2 AND model_name IN (SELECT model_name FROM usable_scores WHERE split = 'test')
    GROUP BY model_name
),
scenarios AS (
    SELECT model_name, 'val' AS scenario, threshold, label, score FROM validation JOIN chosen USING (model_name)
    UNION ALL
    SELECT model_name, unnest(['test', 'test (always pneumonia)']), unnest([threshold, 0.5]), label, unnest([score, 1])
    FROM usable_scores JOIN chosen USING (model_name)
    WHERE split = 'test'
),
ranked AS (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank, (score >= threshold)::INT AS predicted
    FROM scenarios
    WINDOW ascending AS (PARTITION BY model_name, scenario ORDER BY score)
)
SELECT model_name, scenario, threshold, count(*) AS n, avg((label = predicted)::INT) AS accuracy,
    avg(predicted) FILTER (label = 1) AS sensitivity, avg(1 - predicted) FILTER (label = 0) AS specificity,
    (sensitivity + specificity) / 2 AS balanced_accuracy,
    (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS roc_auc,
    count(*) FILTER (label = 0 AND predicted = 0) AS tn, count(*) FILTER (label = 0 AND predicted = 1) AS fp,
    count(*) FILTER (label = 1 AND predicted = 0) AS fn, count(*) FILTER (label = 1 AND predicted = 1) AS tp
FROM ranked
GROUP BY model_name, scenario, threshold
