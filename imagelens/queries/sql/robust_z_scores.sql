WITH centred AS (
    SELECT image_id, split, mean_intensity, std_intensity,
        mean_intensity - median(mean_intensity) OVER () AS brighter,
        std_intensity - median(std_intensity) OVER () AS harsher
    FROM collection
    WHERE standard
)
SELECT image_id, split, mean_intensity, std_intensity,
    brighter / nullif(1.4826 * median(abs(brighter)) OVER (), 0) AS z_mean,
    harsher / nullif(1.4826 * median(abs(harsher)) OVER (), 0) AS z_std
FROM centred
