SELECT pixel_sha1, count(*) AS n_images, count(DISTINCT (height, width, channels, dtype, pixels)) AS n_variants,
    n_variants = 1 AS identical
FROM collection
GROUP BY pixel_sha1
HAVING count(DISTINCT split) > 1
