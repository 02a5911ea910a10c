SELECT * EXCLUDE (event_at, arrived_at) FROM {{steps/snapshots}} ANTI JOIN account_outcomes USING (id)
