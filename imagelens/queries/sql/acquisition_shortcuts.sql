WITH observed AS (
    SELECT label, unnest(['hospital', 'scanner', 'view', 'age']) AS factor,
        unnest([
            c.hospital_id::VARCHAR,
            scanner_model,
            translate(trim(view_position, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
            CASE WHEN year(study_date) >= birth_year THEN floor((year(study_date) - birth_year) / 10)::VARCHAR END
        ]) AS level
    FROM collection c LEFT JOIN devices USING (device_id) LEFT JOIN patients USING (patient_id)
    WHERE labelled
),
cells AS (
    SELECT factor, count(*) AS n, sum(1 - label) AS seen0, sum(label) AS seen1,
        n * sum(seen0) OVER whole / sum(n) OVER whole AS expected0,
        n * sum(seen1) OVER whole / sum(n) OVER whole AS expected1
    FROM observed
    WHERE level <> ''
    GROUP BY factor, level
    WINDOW whole AS (PARTITION BY factor)
)
SELECT factor, coalesce(sum(n), 0)::BIGINT AS n_images, count(n) AS n_levels,
    CASE WHEN n_levels > 1 AND sum(seen0) > 0 AND sum(seen1) > 0
        THEN sum((seen0 - expected0) ** 2 / expected0 + (seen1 - expected1) ** 2 / expected1)
    END AS chi_square,
    sqrt(chi_square / n_images) AS cramers_v
FROM (SELECT unnest(['hospital', 'scanner', 'view', 'age']) AS factor) LEFT JOIN cells USING (factor)
GROUP BY factor
