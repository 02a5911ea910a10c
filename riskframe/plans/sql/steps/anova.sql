-- Reads the relation "wide".
WITH classes AS (
    SELECT feature, count(v) AS n, avg(v) AS mean, var_pop(v) * count(v) AS within, min(v) AS low, max(v) AS high
    FROM (SELECT *, if(isfinite(value), value, NULL) AS v FROM {{steps/cells}} WHERE split = 'train')
    GROUP BY feature, target
), centred AS (
    SELECT *, mean - sum(n * mean) OVER features / sum(n) OVER features AS shift
    FROM classes
    WINDOW features AS (PARTITION BY feature)
)
SELECT
    feature,
    sum(n)::BIGINT AS n_values,
    CASE WHEN count(mean) = 2 AND sum(n) >= 3 AND min(low) < max(high)
        THEN sum(n * shift * shift) / (sum(within) / (sum(n) - 2))
    END AS f_score
FROM centred
GROUP BY feature
