WITH traits AS (
    SELECT device_id, frac_black, frac_white, min_intensity = max_intensity AS blank,
        list_max(list_filter(pixel_values, lambda x, i: i <= 28 OR i > 756 OR i % 28 <= 1)) = 0 AS framed,
        image_id IN (SELECT image_id FROM unusual_images) AS unusual
    FROM collection
    WHERE standard
)
SELECT device_id, hospital_id, scanner_model, count(blank) AS n_images, count(*) FILTER (blank) AS n_blank,
    count(*) FILTER (framed AND NOT blank) AS n_bordered, count(*) FILTER (unusual) AS n_unusual,
    avg(frac_black) AS avg_frac_black, avg(frac_white) AS avg_frac_white
FROM devices LEFT JOIN traits USING (device_id)
GROUP BY device_id, hospital_id, scanner_model
