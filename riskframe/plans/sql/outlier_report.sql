SELECT
    feature,
    split,
    cut,
    count(*) AS n_rows,
    count(*) FILTER (value > cut OR value < -cut) AS n_outliers,
    100 * n_outliers / n_rows AS outlier_pct
FROM {{steps/cohort_values}} JOIN {{outlier_fences}} USING (feature)
GROUP BY feature, split, cut
