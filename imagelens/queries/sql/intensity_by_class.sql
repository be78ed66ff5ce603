SELECT statistic, label_name AS class, count(*) AS n_images, round(avg(value), 2) AS mean,
    round(stddev_samp(value), 2) AS sd, round(quantile_cont(value, 0.25), 2) AS q1,
    round(quantile_cont(value, 0.5), 2) AS median, round(quantile_cont(value, 0.75), 2) AS q3
FROM standard_values
GROUP BY ALL
