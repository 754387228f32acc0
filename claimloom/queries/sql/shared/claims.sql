(SELECT * FROM ${bronze} WHERE event_ts IS NOT NULL)
