SELECT splits, count(*) AS n_groups, sum(n_images)::BIGINT AS n_images FROM duplicate_images GROUP BY splits
