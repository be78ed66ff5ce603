-- The distinct arrivals, numbered in order of delivery.
SELECT *,
    coalesce(content_hash, source_uri) AS ledger_key,
    row_number() OVER (ORDER BY arrived_at, arrival_id) AS turn,
    nullif(concat_ws(',',
        CASE WHEN coalesce(octet_length(pixels), 0) = 0 THEN 'no_pixels' END,
        CASE WHEN NOT valid_shape THEN 'bad_shape' END,
        CASE WHEN value_bytes IS NULL THEN 'bad_dtype' END,
        CASE WHEN octet_length(pixels) > 0 AND valid_shape AND value_bytes > 0 AND NOT fits THEN 'bad_length' END,
        CASE WHEN fits AND NOT readable THEN 'non_finite' END,
        CASE WHEN NOT labelled THEN 'bad_label' END
    ), '') AS errors
FROM pixel_rows
WHERE origin = 'feed'
