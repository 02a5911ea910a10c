SELECT
    model_name,
    split,
    threshold,
    tp + fp AS n_predicted,
    coalesce(tp / nullif(tp + fp, 0), 1) AS precision_score,
    coalesce(tp / nullif(n_pos, 0), 0) AS recall_score
FROM {{steps/operating_points}}
