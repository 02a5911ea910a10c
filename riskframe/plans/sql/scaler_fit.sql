SELECT
    feature,
    count(value) AS n_values,
    avg(value) AS mean,
    if(min(value) = max(value), 0, stddev_pop(value)) AS std,
    if(std = 0, 1, std) AS scale
FROM {{steps/cohort_values}}
WHERE split = 'train' AND feature NOT IN ('sex', 'education', 'marriage', 'age')
GROUP BY feature
