WITH train AS (
    SELECT * FROM {{steps/cohort_values}} WHERE split = 'train' AND value IS NOT NULL
), deciles AS (
    SELECT feature, [ordered[(j * len(ordered) + 9) // 10] FOR j IN range(1, 10)] AS cuts
    FROM (SELECT feature, list(value ORDER BY value) AS ordered FROM train GROUP BY feature)
), pairs AS (
    SELECT feature, len([cut FOR cut IN cuts IF cut < value]) AS bin, target, count(*) AS n
    FROM train JOIN deciles USING (feature)
    GROUP BY ALL
), margins AS (
    SELECT
        *,
        sum(n) OVER (PARTITION BY feature) AS n_all,
        sum(n) OVER (PARTITION BY feature, bin) AS n_bin,
        sum(n) OVER (PARTITION BY feature, target) AS n_class
    FROM pairs
)
SELECT
    feature,
    coalesce(sum(n), 0)::BIGINT AS n_values,
    count(DISTINCT bin)::INTEGER AS n_bins,
    sum(n / n_all * ln(n * n_all / (n_bin * n_class))) AS mi
FROM {{steps/feature_names}} LEFT JOIN margins USING (feature)
GROUP BY feature
