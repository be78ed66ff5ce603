SELECT hospital_id, label, count(*) AS n_images, n_images / sum(n_images) OVER hospital AS class_share,
    avg(n_images) OVER hospital / n_images AS weight, count(*) OVER hospital = 2 AS balanced
FROM collection
WHERE standard AND labelled AND split = 'train' AND hospital_id IS NOT NULL
GROUP BY hospital_id, label
WINDOW hospital AS (PARTITION BY hospital_id)
