SELECT coalesce(s.split, 'all') AS split, statistic, label, count(*) AS n, avg(value) AS m, var_samp(value) AS v
FROM standard_values s
WHERE label IS NOT NULL AND statistic IN ('mean_intensity', 'std_intensity')
GROUP BY statistic, label, ROLLUP (s.split)
HAVING s.split IS DISTINCT FROM 'all'
