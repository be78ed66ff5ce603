SELECT DISTINCT ledger_key, l.code_version AS old_version, content_hash IS NOT NULL AS recomputed,
    CASE WHEN recomputed THEN 3 ELSE l.code_version END AS code_version, height, width, channels, dtype,
    mean_intensity, std_intensity, min_intensity, max_intensity, median_intensity, frac_black, frac_white
FROM image_ledger l LEFT JOIN collection ON content_hash = ledger_key
WHERE status = 'ok' AND coalesce(l.code_version, 0) < 3
