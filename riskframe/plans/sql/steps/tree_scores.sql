-- Takes every account of the relation "wide" down every stored tree.
WITH RECURSIVE nodes AS MATERIALIZED {{steps/tree_nodes}}, cells AS MATERIALIZED {{steps/cells}}, paths AS (
    SELECT id, tree_id, 0 AS place FROM wide, stored_trees
    UNION ALL
    SELECT id, tree_id, if(value <= threshold, left_child, right_child)
    FROM paths JOIN nodes USING (tree_id, place) JOIN cells USING (id, feature)
)
SELECT model_name, id, avg(weight1 / (weight0 + weight1)) AS score, if(score >= 0.5, 1, 0) AS prediction
FROM paths JOIN nodes USING (tree_id, place)
WHERE feature IS NULL
GROUP BY model_name, id
