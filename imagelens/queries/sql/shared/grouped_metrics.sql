-- Metrics of each classifier by split, and on test by source. AUCs come from the positives' mid-ranks.
WITH placed AS (
    SELECT model_name, 'split' AS dimension, split AS level, threshold, label, score FROM decided_scores
    UNION ALL
    SELECT model_name,
        unnest(['hospital', 'scanner', 'month', 'all']),
        coalesce(unnest([c.hospital_id::VARCHAR, d.scanner_model, strftime(c.study_date, '%Y-%m'), 'all']), 'unknown'),
        threshold, s.label, score
    FROM decided_scores s LEFT JOIN collection c USING (split, split_index) LEFT JOIN devices d USING (device_id)
    WHERE split = 'test'
),
ranked AS (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
    FROM placed
    WINDOW ascending AS (PARTITION BY model_name, dimension, level ORDER BY score)
),
counted AS (
    SELECT model_name, dimension, level, threshold, count(*) AS n, sum(label * mid_rank) AS rank_sum,
        count(*) FILTER (label = 0 AND score < threshold) AS tn,
        count(*) FILTER (label = 0 AND score >= threshold) AS fp,
        count(*) FILTER (label = 1 AND score < threshold) AS fn,
        count(*) FILTER (label = 1 AND score >= threshold) AS tp
    FROM ranked
    GROUP BY ALL
)
SELECT model_name, dimension, level, threshold, n, (tp + tn) / n AS accuracy,
    tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
    (sensitivity + specificity) / 2 AS balanced_accuracy,
    (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS roc_auc,
    tn, fp, fn, tp
FROM counted
