-- One row per distinct score of a group, and one for the threshold that nothing reaches.
WITH ties AS (
    SELECT model_name, split, score AS threshold, sum(target) AS pos, sum(1 - target) AS neg
    FROM {{steps/usable_scores}}
    GROUP BY ALL
)
SELECT
    *,
    sum(pos) OVER downward::BIGINT AS tp,
    sum(neg) OVER downward::BIGINT AS fp,
    sum(pos) OVER (PARTITION BY model_name, split)::BIGINT AS n_pos,
    sum(neg) OVER (PARTITION BY model_name, split)::BIGINT AS n_neg
FROM (SELECT * FROM ties UNION SELECT model_name, split, 'infinity'::DOUBLE, 0, 0 FROM ties)
WINDOW downward AS (PARTITION BY model_name, split ORDER BY threshold DESC)
