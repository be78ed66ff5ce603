SELECT * EXCLUDE (squares), mean_score - positive_rate AS gap,
    sum(n * abs(mean_score - positive_rate)) OVER curve / sum(n) OVER curve AS calibration_error,
    sum(squares) OVER curve / sum(n) OVER curve AS brier_score
FROM (
    SELECT model_name, split, least(greatest(floor(score * 10), 0), 9)::INTEGER AS bin, count(*) AS n,
        avg(score) AS mean_score, avg(label) AS positive_rate, sum((score - label) ^ 2) AS squares
    FROM usable_scores
    GROUP BY ALL
)
WINDOW curve AS (PARTITION BY model_name, split)
