WITH nulls AS (SELECT count(*) - count(COLUMNS(*)) AS "null:\0" FROM image_metadata),
others AS (
    SELECT 0::BIGINT AS missing_columns,
        (SELECT count(*) FROM images) - count(*) AS duplicate_ids,
        count(*) FILTER (NOT readable) AS non_finite_statistics,
        count(*) FILTER (min_intensity < 0 OR max_intensity > 255) AS out_of_range,
        count(*) FILTER (NOT readable OR mean_intensity < min_intensity OR mean_intensity > max_intensity) AS "order",
        count(*) FILTER (std_intensity < 0) AS negative_std,
        count(*) FILTER (c.dtype <> 'uint8') AS dtype,
        count(*) FILTER (fits AND NOT readable) AS non_finite_pixels
    FROM collection c
)
SELECT rule, n_violations, CASE WHEN n_violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (UNPIVOT (SELECT * FROM nulls POSITIONAL JOIN others) ON COLUMNS(*) INTO NAME rule VALUE n_violations)
