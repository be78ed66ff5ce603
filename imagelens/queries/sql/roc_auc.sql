SELECT model_name, split, tn + fp AS n_negative, fn + tp AS n_positive, roc_auc FROM classification_metrics
