-- The distinct images.
SELECT *, printf('%s_%05d', split, split_index) AS image_id FROM pixel_rows WHERE origin = 'collection'
