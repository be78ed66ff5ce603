SELECT image_id, split, label_name, statistic, value FROM standard_values
