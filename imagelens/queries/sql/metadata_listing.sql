SELECT row_number() OVER (ORDER BY split, split_index) AS position, image_id, split, label, width, height,
    mean_intensity, std_intensity, min_intensity, max_intensity
FROM collection
