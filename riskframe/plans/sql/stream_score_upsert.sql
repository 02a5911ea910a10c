WITH wide AS (SELECT *, 'feed' AS split, 0 AS target FROM {{steps/latest_snapshots}})
SELECT id, event_id, score, prediction FROM {{steps/tree_scores}} JOIN wide USING (id) WHERE model_name = 'forest'
