SELECT scores.*, coalesce(best, 0.5) AS threshold, if(score >= threshold, 1, 0) AS prediction
FROM (SELECT * REPLACE (if(isnan(score), NULL, score) AS score) FROM model_scores) scores
LEFT JOIN (
    SELECT model_name, threshold AS best FROM {{threshold_sweep}} WHERE split = 'val' AND is_best
) USING (model_name)
