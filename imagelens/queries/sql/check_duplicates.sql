WITH repeated AS (
    SELECT count(*) AS size, count(DISTINCT split) AS n_splits, count(DISTINCT label) AS n_labels
    FROM collection
    GROUP BY pixels
    HAVING size > 1
)
SELECT CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'WARN' END AS status, count(*) AS n_groups,
    coalesce(sum(size), 0)::BIGINT AS n_images, count(*) FILTER (n_splits > 1) AS n_cross_split,
    count(*) FILTER (n_labels > 1) AS n_label_conflicts
FROM repeated
