WITH cells AS (
    SELECT image_id, split, label, unnest(range(784)) AS place, unnest(pixel_values) / 255 AS value
    FROM collection
    WHERE standard AND labelled AND split IN ('train', 'val', 'test')
),
scaling AS (
    SELECT place, avg(value) AS centre, coalesce(nullif(stddev_pop(value), 0), 1) AS scale
    FROM cells
    WHERE split = 'train'
    GROUP BY place
)
SELECT image_id, split, label, list((value - centre) / scale ORDER BY place) AS features
FROM cells JOIN scaling USING (place)
GROUP BY image_id, split, label
