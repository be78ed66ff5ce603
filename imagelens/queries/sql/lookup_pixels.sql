WITH cut AS (
    SELECT *, string_split(image_id, '_')[-1] AS digits,
        CASE WHEN image_id IS NULL THEN split IS NOT NULL AND split_index IS NOT NULL
            ELSE contains(image_id, '_') AND regexp_full_match(digits, '[0-9]{1,18}') END AS well_formed
    FROM review_requests
),
wanted AS (
    SELECT request_id, well_formed,
        CASE WHEN well_formed THEN coalesce(left(image_id, -length(digits) - 1), split) END AS split,
        CASE WHEN well_formed THEN coalesce(try_cast(digits AS BIGINT), split_index) END AS split_index
    FROM cut
)
SELECT request_id,
    CASE WHEN NOT well_formed THEN 'malformed' WHEN pixels IS NULL THEN 'not_found' ELSE 'found' END AS status,
    split, split_index, label, height, width, channels, dtype, pixels
FROM wanted LEFT JOIN (SELECT DISTINCT * FROM images) USING (split, split_index)
