WITH sources AS (
    SELECT hospital_id, grouping(hospital_id) = 1 AS fallback, avg(value) AS source_mean, stddev_pop(value) AS source_sd
    FROM (SELECT hospital_id, unnest(pixel_values) AS value FROM collection WHERE standard AND split = 'train')
    GROUP BY ROLLUP (hospital_id)
    HAVING count(*) > 0
),
routed AS (
    SELECT image_id, hospital_id, pixel_values,
        CASE WHEN hospital_id IN (SELECT hospital_id FROM sources) THEN hospital_id END AS source_id
    FROM collection
    WHERE standard
)
SELECT image_id, r.hospital_id, fallback, source_mean, source_sd,
    list_transform(pixel_values, lambda x: ((x - source_mean) / coalesce(nullif(source_sd, 0), 1))::FLOAT)
        AS standardized
FROM routed r JOIN sources s ON s.hospital_id IS NOT DISTINCT FROM source_id AND fallback = (source_id IS NULL)
