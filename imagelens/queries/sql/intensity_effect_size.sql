WITH pooled AS (
    SELECT statistic, split, arg_min(m, label) AS m0, arg_max(m, label) AS m1,
        CASE WHEN min(n) > 1 THEN nullif(sqrt(sum((n - 1) * v) / sum(n - 1)), 0) END AS sd
    FROM class_moments
    WHERE label IN (0, 1)
    GROUP BY statistic, split
    HAVING count(*) = 2
)
SELECT statistic, split, round(m0, 2) AS normal_mean, round(m1, 2) AS pneumonia_mean, round(m1 - m0, 2) AS diff,
    round((m1 - m0) / sd, 2) AS cohens_d
FROM pooled
