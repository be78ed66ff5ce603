WITH sided AS (
    SELECT image_id, unnest([z_mean, z_std]) AS z,
        unnest([
            CASE WHEN z_mean < 0 THEN 'very dark' ELSE 'very bright' END,
            CASE WHEN z_std < 0 THEN 'very low contrast' ELSE 'very high contrast' END
        ]) AS reason
    FROM robust_z_scores
)
SELECT reason, image_id, split, split_index, label_name, round(mean_intensity, 1) AS mean_intensity,
    round(std_intensity, 1) AS std_intensity, min_intensity, max_intensity, pixel_sha1, round(z, 2) AS robust_z,
    row_number() OVER (PARTITION BY reason ORDER BY abs(z) DESC, image_id) AS rank_in_reason
FROM sided JOIN collection USING (image_id)
WHERE abs(z) > 3.5
