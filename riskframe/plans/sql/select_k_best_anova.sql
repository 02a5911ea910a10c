WITH wide AS {{engineered_features}}, names AS (
    SELECT json_keys(to_json(wide))[3:-2] AS in_order FROM wide LIMIT 1
), scores AS (
    SELECT feature, list_position(in_order, feature) AS position, f_score FROM {{steps/anova}}, names
)
SELECT
    *,
    row_number() OVER (ORDER BY f_score DESC NULLS LAST, position DESC)::INTEGER AS score_rank,
    score_rank <= 15 AS selected
FROM scores
