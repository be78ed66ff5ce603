SELECT pixel_sha1, image_ids, splits, n_labels, n_labels > 1 AS label_conflict
FROM duplicate_images SEMI JOIN verify_duplicates USING (pixel_sha1)
