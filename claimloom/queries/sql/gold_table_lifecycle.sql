WITH claims AS (FROM ${bronze} UNION ALL BY NAME FROM ${parsed_claims}),
${featured},
offered AS (
  SELECT *,
    CASE WHEN event_ts BETWEEN TIMESTAMP '2025-07-01 10:00:00' AND TIMESTAMP '2025-07-01 12:00:00'
      THEN event_ts END AS offered_ts
  FROM featured)
SELECT ${gold_columns},
  CASE WHEN message_id IS NULL THEN 'backfill'
    WHEN event_ts BETWEEN ingest_ts - INTERVAL 5 MINUTE AND ingest_ts THEN 'stream' ELSE 'repair'
  END AS loaded_by,
  CASE WHEN member_id IS NOT NULL
    THEN greatest(member_ts, max(offered_ts) OVER (PARTITION BY member_id))
  END AS member_stored_ts,
  CASE WHEN provider_id IS NOT NULL
    THEN greatest(provider_ts, max(offered_ts) OVER (PARTITION BY provider_id))
  END AS provider_stored_ts,
  count(*) FILTER (label_should_decline IN (0, 1)) OVER () AS used_rows
FROM offered
LEFT JOIN (
  SELECT entity_id AS member_id, max(event_ts) AS member_ts
  FROM ${store} WHERE feature_view = 'member_features' GROUP BY ALL) USING (member_id)
LEFT JOIN (
  SELECT entity_id AS provider_id, max(event_ts) AS provider_ts
  FROM ${store} WHERE feature_view = 'provider_features' GROUP BY ALL) USING (provider_id)
