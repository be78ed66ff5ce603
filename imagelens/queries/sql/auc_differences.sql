-- An image's midrank among all, less that within its class, counts the images of the other class below it.
WITH paired AS (
    SELECT s.*, c.model_name AS champion, c.score AS champion_score
    FROM usable_scores s JOIN usable_scores c USING (split, split_index)
    WHERE s.model_name != c.model_name AND c.model_name = (
        SELECT model_name FROM roc_auc a WHERE split = 'val' AND a.roc_auc IS NOT NULL
        ORDER BY a.roc_auc DESC, model_name LIMIT 1)
), counted AS (
    SELECT *, count(*) OVER curve - count(*) OVER class AS n_others,
        (rank() OVER (curve ORDER BY score) + count(*) OVER (curve ORDER BY score)
            - rank() OVER (class ORDER BY score) - count(*) OVER (class ORDER BY score)) / 2 AS own_below,
        (rank() OVER (curve ORDER BY champion_score) + count(*) OVER (curve ORDER BY champion_score)
            - rank() OVER (class ORDER BY champion_score) - count(*) OVER (class ORDER BY champion_score)
        ) / 2 AS their_below
    FROM paired
    WINDOW curve AS (PARTITION BY model_name, split), class AS (PARTITION BY model_name, split, label)
), placed AS (
    SELECT *, abs(1 - label - own_below / nullif(n_others, 0)) AS own,
        abs(1 - label - their_below / nullif(n_others, 0)) AS theirs
    FROM counted
)
SELECT model_name, split, champion,
    count(*) FILTER (label = 0) AS n_negative, count(*) FILTER (label = 1) AS n_positive,
    avg(own) FILTER (label = 1) AS roc_auc, avg(theirs) FILTER (label = 1) AS champion_auc,
    avg(own - theirs) FILTER (label = 1) AS difference,
    sqrt(var_samp(own - theirs) FILTER (label = 0) / n_negative
        + var_samp(own - theirs) FILTER (label = 1) / n_positive) AS standard_error,
    difference - 1.96 * standard_error AS ci_low, difference + 1.96 * standard_error AS ci_high
FROM placed
GROUP BY model_name, split, champion
