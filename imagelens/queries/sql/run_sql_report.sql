SELECT split, label_name, count(*) AS n FROM collection GROUP BY ALL
