(SELECT * REPLACE (ingest_ts AT TIME ZONE 'UTC' AS ingest_ts), ${event_ts} AS event_ts
 FROM bronze_claims)
