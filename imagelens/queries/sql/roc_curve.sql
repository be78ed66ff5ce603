WITH points AS (
    SELECT model_name, split, score AS threshold,
        [count(*) FILTER (label = 0), count(*) FILTER (label = 1)] AS step,
        (sum(count(*) FILTER (label = 0)) OVER descending)::BIGINT AS fp,
        (sum(count(*) FILTER (label = 1)) OVER descending)::BIGINT AS tp
    FROM usable_scores
    GROUP BY model_name, split, score
    WINDOW descending AS (PARTITION BY model_name, split ORDER BY score DESC)
),
kept AS (
    SELECT model_name, split, threshold, fp, tp
    FROM points
    WINDOW descending AS (PARTITION BY model_name, split ORDER BY threshold DESC)
    QUALIFY row_number() OVER descending = 1 OR lead(step) OVER descending IS DISTINCT FROM step
    UNION
    SELECT model_name, split, 'inf'::DOUBLE, 0, 0 FROM points
)
SELECT model_name, split, row_number() OVER (PARTITION BY model_name, split ORDER BY threshold DESC) - 1 AS point,
    threshold, fp, tp, fp / nullif(max(fp) OVER curve, 0) AS fpr, tp / nullif(max(tp) OVER curve, 0) AS tpr
FROM kept
WINDOW curve AS (PARTITION BY model_name, split)
