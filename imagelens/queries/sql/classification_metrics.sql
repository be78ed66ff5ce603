SELECT * EXCLUDE (dimension) RENAME (level AS split) FROM grouped_metrics WHERE dimension = 'split'
