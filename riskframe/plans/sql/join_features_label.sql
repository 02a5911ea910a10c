SELECT
    coalesce(f.id, o.id) AS id,
    f.* EXCLUDE (id, event_at, arrived_at),
    o.target,
    f.event_id IS NOT NULL AS has_features,
    o.id IS NOT NULL AS has_outcome
FROM {{steps/snapshots}} f FULL JOIN account_outcomes o ON f.id = o.id
