WITH rates AS (
    SELECT model_name, split, unnest(['accuracy', 'sensitivity', 'specificity']) AS metric,
        unnest([n, tp + fn, tn + fp]) AS n_trials, unnest([tp + tn, tp, tn]) AS n_correct,
        unnest([accuracy, sensitivity, specificity]) AS rate
    FROM classification_metrics
)
SELECT *,
    CASE WHEN n_trials > 0 THEN greatest(rate - 1.96 * sqrt(rate * (1 - rate) / n_trials), 0) END AS ci_low,
    CASE WHEN n_trials > 0 THEN least(rate + 1.96 * sqrt(rate * (1 - rate) / n_trials), 1) END AS ci_high
FROM rates
