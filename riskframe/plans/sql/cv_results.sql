SELECT
    * EXCLUDE (model_name),
    rank() OVER (PARTITION BY search_id ORDER BY round(mean_test_score, 9) DESC NULLS LAST)::INTEGER AS rank_test_score
FROM {{steps/candidates}}
