WITH nodes AS (
    SELECT *, 2 * weight0 * weight1 / (weight0 + weight1) AS impurity FROM {{steps/tree_nodes}}
), splits AS (
    SELECT n.model_name, n.tree_id, n.feature, n.impurity - l.impurity - r.impurity AS gain
    FROM nodes n
    JOIN nodes l ON l.tree_id = n.tree_id AND l.place = n.left_child
    JOIN nodes r ON r.tree_id = n.tree_id AND r.place = n.right_child
), gaining_trees AS (
    SELECT tree_id, sum(gain) AS total, count(*) OVER (PARTITION BY model_name) AS n_trees
    FROM splits
    GROUP BY model_name, tree_id
    HAVING total > 0
)
SELECT
    model_name,
    feature,
    coalesce(sum(gain / total / n_trees), 0) AS importance,
    rank() OVER (PARTITION BY model_name ORDER BY round(importance, 9) DESC)::INTEGER AS importance_rank
FROM splits LEFT JOIN gaining_trees USING (tree_id)
GROUP BY model_name, feature
