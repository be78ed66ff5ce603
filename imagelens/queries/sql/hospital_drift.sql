WITH months AS (
    SELECT hospital_id, date_trunc('month', study_date)::DATE AS month, count(*) AS n_images,
        avg(label) FILTER (labelled) AS positive_rate, avg(height::DOUBLE * width) FILTER (readable) AS avg_pixels,
        avg(mean_intensity) FILTER (standard) AS avg_brightness, avg(std_intensity) FILTER (standard) AS avg_contrast
    FROM collection
    WHERE hospital_id IS NOT NULL AND study_date IS NOT NULL
    GROUP BY ALL
)
SELECT later.*, later.positive_rate - earlier.positive_rate AS positive_rate_change,
    later.avg_pixels - earlier.avg_pixels AS pixels_change,
    later.avg_brightness - earlier.avg_brightness AS brightness_change,
    later.avg_contrast - earlier.avg_contrast AS contrast_change
FROM months later
    LEFT JOIN months earlier
        ON later.hospital_id = earlier.hospital_id AND later.month = earlier.month + INTERVAL 1 MONTH
