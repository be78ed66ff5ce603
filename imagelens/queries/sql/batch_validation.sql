SELECT batch_id, hospital_id, count(*) AS n_arrivals, sum(n_rows - 1)::BIGINT AS n_redelivered,
    count(*) FILTER (NOT readable) AS n_unreadable, count(*) FILTER (NOT labelled) AS n_bad_label,
    count(*) FILTER (readable AND NOT standard) AS n_nonstandard,
    count(*) FILTER (readable) - count(DISTINCT content_hash) AS n_copies,
    CASE
        WHEN n_unreadable > 0 OR n_bad_label > 0 THEN 'FAIL'
        WHEN n_nonstandard > 0 OR n_copies > 0 THEN 'WARN'
        ELSE 'PASS'
    END AS status
FROM feed JOIN (SELECT arrival_id, count(*) AS n_rows FROM arrivals GROUP BY arrival_id) USING (arrival_id)
GROUP BY batch_id, hospital_id
