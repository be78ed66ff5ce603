SELECT content_hash, count(*) OVER (PARTITION BY content_hash) AS n_arrivals, source_uri, hospital_id, device_id,
    patient_id, study_time::DATE AS study_date, arrived_at::DATE AS ingest_date, height, width, channels, dtype,
    mean_intensity, std_intensity, min_intensity, max_intensity, median_intensity, frac_black, frac_white,
    3 AS code_version
FROM feed LEFT JOIN image_ledger USING (ledger_key)
WHERE readable AND (status IS NULL OR (status = 'failed' AND attempts < 3))
QUALIFY turn = min(turn) OVER (PARTITION BY content_hash)
