SELECT content_hash, count(*) FILTER (label = 0) AS n_normal, count(*) FILTER (label = 1) AS n_pneumonia,
    count(arrival_id) AS n_arrivals, count(DISTINCT hospital_id) AS n_hospitals,
    CASE WHEN n_normal <> n_pneumonia THEN mode(label) END AS majority_label
FROM pixel_rows
WHERE readable AND labelled
GROUP BY content_hash
HAVING count(DISTINCT label) = 2
