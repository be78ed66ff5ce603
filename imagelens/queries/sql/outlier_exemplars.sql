WITH pictures AS (
    SELECT *, count(*) OVER (PARTITION BY reason) AS n_flagged
    FROM unusual_images
    QUALIFY rank_in_reason = min(rank_in_reason) OVER (PARTITION BY reason, pixel_sha1)
),
after_dark AS (SELECT * FROM pictures WHERE reason = 'very dark' ORDER BY rank_in_reason LIMIT 4),
after_bright AS (
    FROM after_dark UNION ALL
    (FROM pictures ANTI JOIN after_dark USING (pixel_sha1)
        WHERE reason = 'very bright' ORDER BY rank_in_reason LIMIT 4)
),
after_flat AS (
    FROM after_bright UNION ALL
    (FROM pictures ANTI JOIN after_bright USING (pixel_sha1)
        WHERE reason = 'very low contrast' ORDER BY rank_in_reason LIMIT 4)
),
after_harsh AS (
    FROM after_flat UNION ALL
    (FROM pictures ANTI JOIN after_flat USING (pixel_sha1)
        WHERE reason = 'very high contrast' ORDER BY rank_in_reason LIMIT 4)
)
SELECT reason, (row_number() OVER (PARTITION BY reason ORDER BY rank_in_reason))::INT AS pick, n_flagged, image_id,
    p.label_name, p.mean_intensity, p.std_intensity, robust_z, rank_in_reason, p.pixel_sha1, pixels
FROM after_harsh p JOIN collection USING (image_id)
