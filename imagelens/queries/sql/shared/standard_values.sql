-- Five statistics of each standard image in long form.
SELECT image_id, split, label, label_name, hospital_id,
    unnest(['mean_intensity', 'std_intensity', 'median_intensity', 'min_intensity', 'max_intensity']) AS statistic,
    unnest([mean_intensity, std_intensity, median_intensity, min_intensity, max_intensity]) AS value
FROM collection
WHERE standard
