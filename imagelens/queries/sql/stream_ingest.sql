SELECT arrival_id, source_uri, hospital_id, device_id, patient_id, study_time::DATE AS study_date,
    arrived_at::DATE AS ingest_date, label, height, width, channels, dtype,
    CASE WHEN errors IS NULL THEN 'ok' ELSE 'quarantined' END AS status, errors, sound.* EXCLUDE (arrival_id),
    3 AS code_version
FROM feed LEFT JOIN (
    SELECT arrival_id, content_hash, mean_intensity, std_intensity, min_intensity, max_intensity, median_intensity,
        frac_black, frac_white
    FROM feed
    WHERE errors IS NULL
) sound USING (arrival_id)
