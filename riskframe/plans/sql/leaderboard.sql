-- Rounding to nine places first lets a half that floating point just misses count as one.
WITH rounded AS (
    SELECT model_name, split, round_even(round(100 * COLUMNS('_score$'), 9), 0) / 100 FROM {{split_metrics}}
)
SELECT
    model_name,
    max(f1_score) FILTER (split = 'train') AS train_f1_score,
    max(recall_score) FILTER (split = 'train') AS train_recall_score,
    max(precision_score) FILTER (split = 'train') AS train_precision_score,
    max(balanced_accuracy_score) FILTER (split = 'train') AS train_balanced_accuracy_score,
    max(f1_score) FILTER (split = 'val') AS val_f1_score,
    max(recall_score) FILTER (split = 'val') AS val_recall_score,
    max(precision_score) FILTER (split = 'val') AS val_precision_score,
    max(balanced_accuracy_score) FILTER (split = 'val') AS val_balanced_accuracy_score,
    max(f1_score) FILTER (split = 'test') AS test_f1_score,
    max(recall_score) FILTER (split = 'test') AS test_recall_score,
    max(precision_score) FILTER (split = 'test') AS test_precision_score,
    max(balanced_accuracy_score) FILTER (split = 'test') AS test_balanced_accuracy_score,
    rank() OVER (ORDER BY val_f1_score DESC NULLS LAST)::INTEGER AS model_rank
FROM rounded
GROUP BY model_name
