-- Each event is treated as an account of a fourth set.
WITH coded AS (
    SELECT * FROM {{steps/cohort}}
    UNION ALL BY NAME
    SELECT DISTINCT event_id AS id, 'feed' AS split, * EXCLUDE (event_id, id, event_at, arrived_at)
    FROM {{steps/snapshots}}
)
SELECT events.*, prepared.* EXCLUDE (id, split, target)
FROM (SELECT DISTINCT event_id, id FROM account_feed) events
JOIN {{steps/engineered}} prepared ON prepared.id = events.event_id AND split = 'feed'
