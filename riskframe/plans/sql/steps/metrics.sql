-- Reads the relation "counts".
SELECT
    *,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
    coalesce(list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]), 0) AS balanced_accuracy_score
FROM counts
