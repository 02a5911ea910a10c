SELECT
    search_id,
    model_name,
    count(*) OVER (PARTITION BY search_id)::INTEGER AS n_candidates,
    iter AS last_iter,
    if(mean_test_score IS NULL, NULL, candidate) AS best_candidate,
    if(mean_test_score IS NULL, NULL, params) AS best_params,
    mean_test_score AS best_score
FROM {{steps/candidates}}
QUALIFY row_number() OVER (
    PARTITION BY search_id ORDER BY iter DESC, round(mean_test_score, 9) DESC NULLS LAST, candidate
) = 1
