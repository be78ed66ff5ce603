WITH listed AS (SELECT source_file, lower(expected_md5) AS sum FROM checksums WHERE expected_md5 IS NOT NULL),
names AS (SELECT source_file FROM listed UNION SELECT source_file FROM archive_files)
SELECT dataset, source_file,
    CASE
        WHEN content IS NULL THEN 'missing'
        WHEN source_file NOT IN (SELECT source_file FROM listed) THEN 'unexpected'
        WHEN (source_file, md5(content)) IN (SELECT (source_file, sum) FROM listed) THEN 'ok'
        ELSE 'mismatch'
    END AS status,
    md5(content) AS actual_md5, octet_length(content) AS n_bytes
FROM names LEFT JOIN archive_files USING (source_file)
