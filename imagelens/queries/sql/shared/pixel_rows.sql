-- Every distinct image and arrival, with its decoded values, statistics and hashes.
WITH raw AS (
    SELECT DISTINCT 'collection' AS origin, * FROM images
    UNION ALL BY NAME
    SELECT DISTINCT 'feed' AS origin, * FROM arrivals
),
sized AS (
    SELECT *,
        CASE dtype WHEN 'uint8' THEN 1 WHEN 'uint16' THEN 2 WHEN 'int16' THEN 2 WHEN 'float32' THEN 4 END
            AS value_bytes,
        coalesce(height > 0 AND width > 0 AND channels > 0, false) AS valid_shape,
        valid_shape AND coalesce(height::HUGEINT * width * channels * value_bytes = octet_length(pixels), false) AS fits
    FROM raw
),
decoded AS (
    SELECT *,
        list_transform(
            list_transform(
                regexp_extract_all(CASE WHEN fits THEN hex(pixels) END, repeat('..', value_bytes)),
                lambda digits: ('0x' || digits[7:8] || digits[5:6] || digits[3:4] || digits[1:2])::BIGINT
            ),
            lambda bits: CASE
                WHEN dtype = 'int16' AND bits >= 32768 THEN bits - 65536
                WHEN dtype <> 'float32' THEN bits
                WHEN (bits >> 23) & 255 = 255 THEN NULL
                ELSE (1 - 2 * (bits >> 31))
                    * ((bits & 8388607) + CASE WHEN (bits >> 23) & 255 > 0 THEN 8388608 ELSE 0 END)
                    * pow(2, greatest((bits >> 23) & 255, 1) - 150)
            END::DOUBLE
        ) AS all_values
    FROM sized
),
judged AS (
    SELECT * EXCLUDE (all_values),
        fits AND list_count(all_values) = len(all_values) AS readable,
        CASE WHEN readable THEN all_values END AS pixel_values
    FROM decoded
)
SELECT *,
    readable AND height = 28 AND width = 28 AND channels = 1 AND dtype = 'uint8' AS standard,
    coalesce(label IN (0, 1), false) AS labelled,
    CASE label WHEN 0 THEN 'normal' WHEN 1 THEN 'pneumonia' ELSE 'unknown' END AS label_name,
    list_sum(pixel_values) / len(pixel_values) AS mean_intensity,
    list_sum(list_transform(pixel_values, lambda x: x * x)) AS squares,
    CASE WHEN dtype = 'uint8'
        THEN sqrt(len(pixel_values) * squares - list_sum(pixel_values) ** 2) / len(pixel_values)
        ELSE list_stddev_pop(pixel_values)
    END AS std_intensity,
    trunc(list_min(pixel_values))::BIGINT AS min_intensity,
    trunc(list_max(pixel_values))::BIGINT AS max_intensity,
    list_median(pixel_values) AS median_intensity,
    len(list_filter(pixel_values, lambda x: x = 0)) / len(pixel_values) AS frac_black,
    CASE WHEN dtype <> 'float32' THEN len(list_filter(
        pixel_values, lambda x: x = CASE dtype WHEN 'uint8' THEN 255 WHEN 'int16' THEN 32767 ELSE 65535 END
    )) / len(pixel_values) END AS frac_white,
    sha1(pixels) AS pixel_sha1,
    CASE WHEN readable
        THEN sha256(pixels || encode(printf('|%dx%dx%d|%s', height, width, channels, dtype)))
    END AS content_hash
FROM judged
