SELECT * EXCLUDE (event_at, arrived_at)
FROM {{steps/snapshots}}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_at DESC NULLS LAST, event_id DESC) = 1
