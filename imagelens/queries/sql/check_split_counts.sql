WITH found AS (SELECT split, count(DISTINCT split_index) AS n FROM images GROUP BY split),
published AS (
    SELECT split, sum(expected_images)::BIGINT AS expected_images FROM split_sizes WHERE dataset = 'core' GROUP BY split
)
SELECT split, coalesce(n, 0) AS n_images, expected_images,
    CASE WHEN n = expected_images THEN 'PASS' ELSE 'FAIL' END AS status
FROM found FULL JOIN published USING (split)
