WITH candidates AS (
    SELECT model_name, label, score FROM usable_scores WHERE split = 'val'
    UNION ALL
    SELECT DISTINCT model_name, NULL, 'inf'::DOUBLE FROM usable_scores
),
counted AS (
    SELECT model_name, score,
        count(*) FILTER (label = 0) OVER model AS negatives, count(*) FILTER (label = 1) OVER model AS positives,
        count(*) FILTER (label = 0) OVER above AS fp, count(*) FILTER (label = 1) OVER above AS tp
    FROM candidates
    WINDOW model AS (PARTITION BY model_name), above AS (PARTITION BY model_name ORDER BY score DESC)
)
SELECT model_name, score AS threshold, tp / positives AS sensitivity, 1 - fp / negatives AS specificity,
    sensitivity + specificity - 1 AS youden_j
FROM counted
WHERE negatives > 0 AND positives > 0
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY tp * negatives - fp * positives DESC, score DESC) = 1
