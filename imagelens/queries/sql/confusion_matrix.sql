SELECT model_name, split,
    unnest(['normal', 'normal', 'pneumonia', 'pneumonia']) AS actual,
    unnest(['normal', 'pneumonia', 'normal', 'pneumonia']) AS predicted,
    unnest([tn, fp, fn, tp]) AS n,
    unnest([specificity, 1 - specificity, 1 - sensitivity, sensitivity]) AS row_share
FROM classification_metrics
