SELECT model_name, split, threshold, tp, fp, tp / nullif(n_pos, 0) AS tpr, fp / nullif(n_neg, 0) AS fpr
FROM {{steps/operating_points}}
