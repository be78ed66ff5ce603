SELECT (row_number() OVER (ORDER BY std_intensity, image_id))::INT AS rank, *
FROM low_variance_images
QUALIFY rank <= 10
