-- One row per candidate of a search.
SELECT
    search_id, model_name, candidate, iter, n_resources, params,
    count(*)::INTEGER AS n_folds,
    avg(fit_time) AS mean_fit_time,
    avg(score_time) AS mean_score_time,
    if(count(test_score) = count(*), avg(test_score), NULL) AS mean_test_score,
    if(count(test_score) = count(*), stddev_pop(test_score), NULL) AS std_test_score,
    if(count(train_score) = count(*), avg(train_score), NULL) AS mean_train_score,
    if(count(train_score) = count(*), stddev_pop(train_score), NULL) AS std_train_score
FROM (
    SELECT DISTINCT
        search_id, model_name, candidate, iter, n_resources, params, fold,
        if(isnan(COLUMNS('_(time|score)$')), NULL, COLUMNS('_(time|score)$'))
    FROM search_folds
)
GROUP BY ALL
