SELECT source_file, split, height, width, channels, count(DISTINCT split_index) AS n_images,
    CASE WHEN height = 28 AND width = 28 AND channels = 1 THEN 'PASS' ELSE 'FAIL' END AS status
FROM images
GROUP BY source_file, split, height, width, channels
