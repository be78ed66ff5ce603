SELECT image_id, split, label, source_file, pixel_sha1, count(*) OVER (PARTITION BY pixels) AS group_size
FROM collection
QUALIFY group_size > 1
