WITH matched AS (
    SELECT source_uri AS ledger_key, turn, content_hash FROM feed
    UNION
    SELECT content_hash, turn, content_hash FROM feed
),
retried AS (
    SELECT ledger_key, attempts AS before, last_error AS old_error, count(turn) AS n_deliveries,
        arg_min(content_hash, turn) AS first_hash,
        CASE
            WHEN attempts >= 3 THEN 'exhausted'
            WHEN n_deliveries = 0 THEN 'waiting'
            WHEN count(content_hash) > 0 THEN 'recovered'
            ELSE 'failed_again'
        END AS outcome
    FROM image_ledger LEFT JOIN matched USING (ledger_key)
    WHERE status = 'failed'
    GROUP BY ledger_key, attempts, last_error
)
SELECT ledger_key, outcome, n_deliveries,
    CASE outcome WHEN 'recovered' THEN before + 1 WHEN 'failed_again' THEN least(before + n_deliveries, 3) ELSE before
        END::INT AS attempts,
    CASE outcome WHEN 'failed_again' THEN 'unreadable' ELSE old_error END AS last_error,
    CASE outcome WHEN 'recovered' THEN first_hash END AS content_hash
FROM retried
