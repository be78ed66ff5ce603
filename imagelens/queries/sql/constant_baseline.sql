SELECT split, 0.5::DOUBLE AS threshold, count(*) AS n, avg(label) AS accuracy,
    avg(1) FILTER (label = 1) AS sensitivity, avg(0) FILTER (label = 0) AS specificity,
    (sensitivity + specificity) / 2 AS balanced_accuracy, balanced_accuracy AS roc_auc,
    0::BIGINT AS tn, count(*) FILTER (label = 0) AS fp, 0::BIGINT AS fn, count(*) FILTER (label = 1) AS tp
FROM collection
WHERE standard AND labelled
GROUP BY split
