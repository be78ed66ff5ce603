SELECT printf('%s_%05d', split, split_index) AS image_id, source_file, count(*) AS n_rows, count(*) - 1 AS n_extra
FROM images
GROUP BY ALL
HAVING count(*) > 1
