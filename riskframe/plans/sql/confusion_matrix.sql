SELECT
    model_name,
    split,
    count(*) FILTER (target = 0 AND score < 0.5) AS tn,
    count(*) FILTER (target = 0 AND score >= 0.5) AS fp,
    count(*) FILTER (target = 1 AND score < 0.5) AS fn,
    count(*) FILTER (target = 1 AND score >= 0.5) AS tp,
    tp + fp AS predicted_1,
    tn + fn AS predicted_0,
    count(*) FILTER (target IS NULL OR score IS NULL) AS n_skipped
FROM (SELECT * REPLACE (if(isnan(score), NULL, score) AS score) FROM model_scores)
GROUP BY model_name, split
HAVING n_skipped < count(*)
