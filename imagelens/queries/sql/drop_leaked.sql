SELECT image_id, split, label, pixel_sha1, count(*) FILTER (split = 'val') OVER () AS n_val_used,
    (SELECT count(*) FROM collection) - count(*) OVER () AS n_val_dropped_dup
FROM collection
WHERE split <> 'val' OR pixels NOT IN (SELECT pixels FROM images WHERE split = 'train')
