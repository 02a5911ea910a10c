WITH wide AS (
    SELECT *, 'feed' AS split
    FROM {{steps/latest_snapshots}}
    JOIN (
        SELECT id, min(target) AS target FROM account_outcomes GROUP BY id HAVING count(DISTINCT target) = 1
    ) USING (id)
), counts AS (
    SELECT
        model_name,
        count(id) AS n_rows,
        count(*) FILTER (target = 0 AND prediction = 0) AS tn,
        count(*) FILTER (target = 0 AND prediction = 1) AS fp,
        count(*) FILTER (target = 1 AND prediction = 0) AS fn,
        count(*) FILTER (target = 1 AND prediction = 1) AS tp
    FROM (SELECT DISTINCT model_name FROM stored_trees)
    LEFT JOIN {{steps/tree_scores}} USING (model_name)
    LEFT JOIN wide USING (id)
    GROUP BY model_name
)
SELECT * FROM {{steps/metrics}}
