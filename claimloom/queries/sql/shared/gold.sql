(SELECT * REPLACE (event_ts AT TIME ZONE 'UTC' AS event_ts) FROM gold_history)
