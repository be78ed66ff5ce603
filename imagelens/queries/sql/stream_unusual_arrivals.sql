WITH measured AS (
    SELECT arrival_id, hospital_id, mean_intensity, std_intensity, unnest([mean_intensity, std_intensity]) AS value,
        unnest(['very dark', 'very low contrast']) AS low, unnest(['very bright', 'very high contrast']) AS high
    FROM pixel_rows
    WHERE standard
),
usual AS (SELECT low, median(value) AS centre, mad(value) AS spread FROM measured WHERE arrival_id IS NULL GROUP BY low)
SELECT arrival_id, CASE WHEN value < centre THEN low ELSE high END AS reason, hospital_id,
    mean_intensity, std_intensity, (value - centre) / nullif(1.4826 * spread, 0) AS robust_z
FROM measured JOIN usual USING (low)
WHERE arrival_id IS NOT NULL AND abs(robust_z) > 3.5
