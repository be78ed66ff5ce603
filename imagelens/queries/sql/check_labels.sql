SELECT split, count(*) AS n_images, count(*) FILTER (NOT labelled) AS n_invalid,
    list_sort(list_distinct(list(label))) AS observed_labels, count(DISTINCT label) < 2 AS missing_class,
    CASE WHEN n_invalid > 0 OR missing_class THEN 'FAIL' ELSE 'PASS' END AS status
FROM collection
GROUP BY split
