SELECT arrival_id, source_uri, readable, ledger_key,
    CASE
        WHEN status = 'failed' AND attempts >= 3 THEN 'exhausted'
        WHEN status = 'ok' OR (readable AND turn > min(turn) OVER (PARTITION BY content_hash)) THEN 'duplicate'
        WHEN status = 'failed'
            OR source_uri IN (SELECT ledger_key FROM image_ledger WHERE status = 'failed')
            OR turn > min(turn) FILTER (NOT readable) OVER (PARTITION BY source_uri) THEN 'retry'
        ELSE 'new'
    END AS action
FROM feed LEFT JOIN image_ledger USING (ledger_key)
