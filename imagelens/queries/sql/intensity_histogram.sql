WITH ranged AS (
    SELECT *, min(value) OVER (PARTITION BY statistic) AS lo, max(value) OVER (PARTITION BY statistic) AS hi
    FROM standard_values
    WHERE statistic IN ('mean_intensity', 'std_intensity')
),
classes AS (
    SELECT statistic, label_name AS class, lo, hi, count(*) AS class_size, median(value) AS class_median,
        list(CASE WHEN lo = hi THEN 1 WHEN value = hi THEN 39 ELSE 1 + floor(39 * (value - lo) / (hi - lo)) END) AS bins
    FROM ranged
    WHERE label IN (0, 1)
    GROUP BY statistic, label_name, lo, hi
),
binned AS (SELECT *, unnest(generate_series(1, CASE WHEN lo = hi THEN 1 ELSE 39 END))::INT AS bin FROM classes)
SELECT statistic, class, bin, lo + (bin - 1) * (hi - lo) / 39 AS bin_low, lo + bin * (hi - lo) / 39 AS bin_high,
    len(list_filter(bins, lambda b: b = bin)) AS n_images, n_images / nullif(class_size * (hi - lo) / 39, 0) AS density,
    class_size, class_median
FROM binned
