SELECT count(*) FILTER (flagged) AS n_unusual, count(*) AS n_images, n_unusual / nullif(n_images, 0) AS share
FROM (SELECT image_id IN (SELECT image_id FROM unusual_images) AS flagged FROM collection WHERE standard)
