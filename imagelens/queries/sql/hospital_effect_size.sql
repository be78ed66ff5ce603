WITH moments AS (
    SELECT statistic, label, hospital_id, grouping(hospital_id) AS pooled, count(*) AS n, avg(value) AS m,
        var_samp(value) AS v
    FROM standard_values
    WHERE label IN (0, 1) AND statistic IN ('mean_intensity', 'std_intensity')
    GROUP BY statistic, label, ROLLUP (hospital_id)
),
effects AS (
    SELECT hospital_id, pooled, statistic, arg_min(n, label) AS n_normal, arg_max(n, label) AS n_pneumonia,
        arg_max(m, label) - arg_min(m, label) AS diff,
        CASE WHEN min(n) > 1 THEN diff / nullif(sqrt(sum((n - 1) * v) / sum(n - 1)), 0) END AS cohens_d
    FROM moments
    GROUP BY hospital_id, pooled, statistic
    HAVING count(*) = 2
)
SELECT hospital_id, hospital_name, statistic, n_normal, n_pneumonia, diff, cohens_d, pooled_d
FROM effects
    JOIN (SELECT statistic, cohens_d AS pooled_d FROM effects WHERE pooled = 1) USING (statistic)
    LEFT JOIN hospitals USING (hospital_id)
WHERE hospital_id IS NOT NULL
