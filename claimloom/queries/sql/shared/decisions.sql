(SELECT * REPLACE (ts AT TIME ZONE 'UTC' AS ts) FROM decision_events)
