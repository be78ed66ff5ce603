WITH measured AS (
    SELECT origin, hospital_id, date_trunc('month', arrived_at)::DATE AS month,
        unnest(['mean_intensity', 'std_intensity']) AS statistic, unnest([mean_intensity, std_intensity]) AS value
    FROM pixel_rows
    WHERE standard
),
samples AS (
    SELECT hospital_id, month, statistic, value, 1 AS arrived FROM measured WHERE origin = 'feed'
    UNION ALL
    SELECT hospital_id, m.month, statistic, value, 0
    FROM measured JOIN (SELECT DISTINCT hospital_id, month FROM measured WHERE origin = 'feed') m USING (hospital_id)
    WHERE origin = 'collection'
),
gaps AS (
    SELECT *,
        sum(arrived) OVER below / sum(arrived) OVER whole
            - sum(1 - arrived) OVER below / nullif(sum(1 - arrived) OVER whole, 0) AS gap
    FROM samples
    WINDOW whole AS (PARTITION BY hospital_id, month, statistic),
        below AS (PARTITION BY hospital_id, month, statistic ORDER BY value)
)
SELECT hospital_id, month, statistic, count(*) FILTER (arrived = 1) AS n_arrivals,
    count(*) FILTER (arrived = 0) AS n_baseline, max(abs(gap)) AS ks_distance
FROM gaps
GROUP BY ALL
