SELECT image_id, split, label, mean_intensity, std_intensity,
    quantile_cont(std_intensity, 0.25) OVER ()
        - 1.5 * (quantile_cont(std_intensity, 0.75) OVER () - quantile_cont(std_intensity, 0.25) OVER ()) AS threshold
FROM collection
WHERE readable
QUALIFY std_intensity < threshold
