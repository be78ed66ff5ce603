SELECT hospital_id, date_trunc('week', study_time)::DATE AS week_start, count(*) AS n_arrivals,
    count(*) FILTER (date_trunc('week', arrived_at) > date_trunc('week', study_time)) AS n_late,
    avg(label) FILTER (labelled) AS positive_rate, avg(height::DOUBLE * width) FILTER (readable) AS avg_pixels,
    avg(mean_intensity) FILTER (standard) AS avg_brightness, avg(std_intensity) FILTER (standard) AS avg_contrast
FROM feed
WHERE study_time <= arrived_at
GROUP BY ALL
