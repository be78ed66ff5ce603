SELECT patient_id, string_agg(DISTINCT split, ',' ORDER BY split) AS splits, count(*) AS n_images,
    count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'val') AS n_val,
    count(*) FILTER (split = 'test') AS n_test, n_train > 0 AND n_test > 0 AS train_to_test
FROM collection
WHERE patient_id IS NOT NULL
GROUP BY patient_id
HAVING count(DISTINCT split) > 1
