WITH news AS (
    SELECT ledger_key, bool_or(readable) AS readable, count(*) AS n, list(source_uri) AS uris,
        min(arrived_at) AS earliest, max(arrived_at) AS latest
    FROM feed
    GROUP BY ledger_key
),
met AS (
    SELECT *, coalesce(attempts, 0) AS before,
        CASE WHEN coalesce(status, 'failed') = 'failed' AND before < 3 THEN readable END AS succeeds
    FROM image_ledger FULL JOIN news USING (ledger_key)
),
merged AS (
    SELECT ledger_key,
        CASE WHEN n IS NULL THEN source_uris ELSE list_sort(list_distinct(list_concat(source_uris, uris))) END
            AS source_uris,
        CASE WHEN succeeds THEN 'ok' ELSE coalesce(status, 'failed') END AS status,
        CASE WHEN NOT succeeds THEN 'unreadable' ELSE last_error END AS last_error,
        CASE WHEN succeeds THEN before + 1 WHEN NOT succeeds THEN least(before + n, 3) ELSE before END::INT AS attempts,
        CASE WHEN succeeds THEN 3 ELSE code_version END AS code_version,
        least(first_seen, earliest) AS first_seen, greatest(last_seen, latest) AS last_seen
    FROM met
)
SELECT *
FROM merged
WHERE ledger_key NOT IN (
    SELECT uri FROM (SELECT ledger_key, unnest(source_uris) AS uri FROM merged) WHERE uri <> ledger_key
)
