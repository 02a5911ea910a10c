SELECT
    model_name,
    split,
    len([edge FOR edge IN [0.2, 0.4, 0.6, 0.8]::DOUBLE[] IF score > edge])::INTEGER AS bin,
    count(*) AS n_rows,
    avg(score) AS mean_score,
    avg(target) AS positive_rate
FROM {{steps/usable_scores}}
GROUP BY ALL
