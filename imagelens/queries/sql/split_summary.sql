SELECT coalesce(c.split, 'all') AS split, count(*) AS total_images, count(*) FILTER (label = 0) AS normal_images,
    count(*) FILTER (label = 1) AS pneumonia_images, round(100 * pneumonia_images / total_images, 2) AS pct_pneumonia
FROM collection c
GROUP BY ROLLUP (c.split)
HAVING count(*) > 0 AND c.split IS DISTINCT FROM 'all'
