SELECT 'validation_results' AS report, 'check,status,detail' AS header, 6::BIGINT AS n_rows
UNION ALL
SELECT 'duplicate_images', 'pixel_sha1,n_images,image_ids,splits,n_labels', count(*) FROM duplicate_images
UNION ALL
SELECT 'split_summary', 'split,total_images,normal_images,pneumonia_images,pct_pneumonia', count(*) FROM split_summary
UNION ALL
SELECT 'intensity_by_class', 'statistic,class,n_images,mean,sd,q1,median,q3', count(*) FROM intensity_by_class
UNION ALL
SELECT 'intensity_effect_size', 'statistic,split,normal_mean,pneumonia_mean,diff,cohens_d', count(*)
FROM intensity_effect_size
UNION ALL
SELECT 'unusual_images',
    'reason,image_id,split,split_index,label_name,mean_intensity,std_intensity,min_intensity,max_intensity,'
        || 'pixel_sha1,robust_z,rank_in_reason',
    count(*)
FROM unusual_images
