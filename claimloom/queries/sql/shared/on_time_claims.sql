(SELECT * FROM ${bronze} WHERE event_ts BETWEEN ingest_ts - INTERVAL 5 MINUTE AND ingest_ts)
