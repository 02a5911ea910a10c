-- Caps and standardises the relation "cells" of (id, split, feature, value, is_capped, is_scaled) by its train rows,
-- and gives each account's results as the map "treated".
WITH fences AS (
    SELECT feature, quantile_cont(value, 0.75) AS q3, q3 + 1.5 * (q3 - quantile_cont(value, 0.25)) AS cut
    FROM cells
    WHERE split = 'train' AND is_capped
    GROUP BY feature
), capped AS (
    SELECT cells.* REPLACE (CASE WHEN value > cut THEN cut WHEN value < -cut THEN -cut ELSE value END AS value)
    FROM cells LEFT JOIN fences USING (feature)
), moments AS (
    SELECT feature, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS scale
    FROM capped
    WHERE split = 'train' AND isfinite(value)
    GROUP BY feature
)
SELECT id, split, map_from_entries(list((feature, if(is_scaled, (value - mean) / scale, value)))) AS treated
FROM capped LEFT JOIN moments USING (feature)
GROUP BY id, split
