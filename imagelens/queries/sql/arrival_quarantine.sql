SELECT arrival_id, batch_id, hospital_id, source_uri, octet_length(pixels) AS n_bytes, errors
FROM feed
WHERE errors IS NOT NULL
