(SELECT * REPLACE (received_ts AT TIME ZONE 'UTC' AS received_ts) FROM score_requests)
