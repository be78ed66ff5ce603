SELECT image_id, split, label, list_transform(pixel_values, lambda x: (x / 255)::FLOAT) AS features
FROM collection
WHERE standard AND labelled AND split IN ('train', 'val', 'test')
