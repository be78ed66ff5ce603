SELECT * FROM grouped_metrics WHERE dimension <> 'split'
