SELECT content_hash, count(arrival_id) AS n_arrivals, count(split_index) AS n_images,
    coalesce(string_agg(DISTINCT split, ',' ORDER BY split), '') AS splits, count(DISTINCT split) > 1 AS split_leak,
    count(DISTINCT label) FILTER (labelled) = 2 AS label_conflict
FROM pixel_rows
WHERE readable
GROUP BY content_hash
HAVING n_arrivals > 0 AND (split_leak OR label_conflict)
