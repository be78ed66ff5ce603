SELECT pixel_sha1, count(*) AS n_images, string_agg(image_id, ',' ORDER BY image_id) AS image_ids,
    string_agg(DISTINCT split, ',' ORDER BY split) AS splits, count(DISTINCT label) AS n_labels
FROM collection
GROUP BY pixel_sha1
HAVING count(*) > 1
