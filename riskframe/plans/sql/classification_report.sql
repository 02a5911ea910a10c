WITH counts AS {{confusion_matrix}}, classes AS (
    SELECT
        *,
        coalesce(hits / nullif(claimed, 0), 0) AS precision_score,
        coalesce(hits / nullif(support, 0), 0) AS recall_score,
        2 * hits / (claimed + support) AS f1_score
    FROM (
        SELECT model_name, split, '0' AS label, tn AS hits, tn + fn AS claimed, tn + fp AS support FROM counts
        UNION ALL
        SELECT model_name, split, '1', tp, tp + fp, tp + fn FROM counts
    )
    WHERE claimed + support > 0
)
SELECT model_name, split, label, precision_score, recall_score, f1_score, support FROM classes
UNION ALL
SELECT model_name, split, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name, split
UNION ALL
SELECT model_name, split, 'macro avg', avg(COLUMNS('_score$')), sum(support)::BIGINT
FROM classes GROUP BY model_name, split
UNION ALL
SELECT model_name, split, 'weighted avg', sum(COLUMNS('_score$') * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name, split
