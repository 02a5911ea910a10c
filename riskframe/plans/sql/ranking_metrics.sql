SELECT
    model_name,
    split,
    n_pos,
    n_neg,
    sum(pos * (n_neg - fp + neg / 2)) / nullif(n_pos * n_neg, 0) AS roc_auc,
    coalesce(sum(pos / n_pos * tp / (tp + fp)) FILTER (pos > 0), 0) AS average_precision
FROM {{steps/operating_points}}
GROUP BY model_name, split, n_pos, n_neg
