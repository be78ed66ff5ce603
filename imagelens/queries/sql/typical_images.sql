WITH measured AS (
    SELECT *,
        abs(mean_intensity - median(mean_intensity) OVER ())
            + abs(std_intensity - median(std_intensity) OVER ()) AS distance
    FROM collection
    WHERE standard
)
SELECT (row_number() OVER (ORDER BY distance, image_id))::INT AS rank, image_id, split, split_index, label_name,
    round(mean_intensity, 1) AS mean_intensity, round(std_intensity, 1) AS std_intensity, pixels
FROM measured
QUALIFY rank <= 4
