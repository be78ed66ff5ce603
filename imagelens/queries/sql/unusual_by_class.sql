SELECT reason,
    count(*) FILTER (label_name = 'normal') AS normal,
    count(*) FILTER (label_name = 'pneumonia') AS pneumonia,
    count(*) FILTER (label_name = 'unknown') AS "unknown"
FROM unusual_images
GROUP BY reason
