WITH swept AS (
    SELECT
        model_name,
        split,
        step::INTEGER AS step,
        step / 100 AS threshold,
        count(*) FILTER (target = 1 AND score >= step / 100) AS tp,
        count(*) FILTER (target = 0 AND score >= step / 100) AS fp,
        count(*) FILTER (target = 1 AND score < step / 100) AS fn,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
    FROM {{steps/usable_scores}}, range(100) steps(step)
    GROUP BY model_name, split, step
)
SELECT *, row_number() OVER (PARTITION BY model_name, split ORDER BY f1_score DESC, step) = 1 AS is_best FROM swept
