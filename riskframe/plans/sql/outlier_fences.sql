SELECT
    feature,
    count(value) FILTER (split = 'train') AS n_values,
    quantile_cont(value, 0.25) FILTER (split = 'train') AS q1,
    quantile_cont(value, 0.75) FILTER (split = 'train') AS q3,
    q3 + 1.5 * (q3 - q1) AS cut
FROM {{steps/cohort_values}}
WHERE feature SIMILAR TO 'limit_bal|pay_amt.'
GROUP BY feature
