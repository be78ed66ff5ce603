WITH exposed AS (
    SELECT model_name, split, s.label, score,
        CASE
            WHEN pixels IN (SELECT pixels FROM images WHERE split = 'train') THEN 1
            WHEN patient_id IN (SELECT patient_id FROM images WHERE split = 'train') THEN 2
            ELSE 3
        END AS n_subsets
    FROM usable_scores s JOIN collection USING (split, split_index)
    WHERE split <> 'train'
),
ranked AS (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
    FROM (SELECT *, unnest(range(n_subsets)) AS subset FROM exposed)
    WINDOW ascending AS (PARTITION BY model_name, split, subset ORDER BY score)
),
areas AS (
    SELECT model_name, split, subset, count(*) AS n,
        (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc
    FROM ranked
    GROUP BY model_name, split, subset
)
SELECT model_name, split, max(n) AS n_all, max(auc) FILTER (subset = 0) AS auc_all,
    coalesce(max(n) FILTER (subset = 1), 0) AS n_no_copy, max(auc) FILTER (subset = 1) AS auc_no_copy,
    coalesce(max(n) FILTER (subset = 2), 0) AS n_clean, max(auc) FILTER (subset = 2) AS auc_clean,
    auc_all - auc_clean AS inflation
FROM areas
GROUP BY model_name, split
