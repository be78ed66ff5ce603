-- The distinct finite scores of labelled images.
SELECT DISTINCT * FROM scores WHERE label IN (0, 1) AND isfinite(score)
