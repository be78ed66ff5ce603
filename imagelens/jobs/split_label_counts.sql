-- The number of images in each split and class. Run it with: python -m imagelens sql <this file>
SELECT split, label_name, count(*) AS n
FROM image_metadata
GROUP BY split, label_name
ORDER BY split, label_name;
