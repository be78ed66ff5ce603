SELECT label, count(*) AS n_images, avg(count(*)) OVER () / count(*) AS weight
FROM collection
WHERE standard AND labelled AND split = 'train'
GROUP BY label
