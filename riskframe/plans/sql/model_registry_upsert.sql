WITH notes AS (
    SELECT model_name, note_id, metadata, count(DISTINCT note_id) OVER (PARTITION BY model_name) AS n_notes
    FROM model_notes
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY saved_at DESC, note_id DESC) = 1
)
SELECT
    model_name,
    note_id,
    metadata,
    coalesce(n_notes, 0) AS n_notes,
    coalesce(n_rows, 0) AS val_rows,
    f1_score AS val_f1_score
FROM (SELECT model_name FROM model_notes UNION SELECT model_name FROM model_scores)
LEFT JOIN notes USING (model_name)
LEFT JOIN (SELECT * FROM {{split_metrics}} WHERE split = 'val') USING (model_name)
