WITH keys AS (
  SELECT *, TIMESTAMP '2025-06-30 12:00:00' AS now
  FROM ${store}
  FULL JOIN (
    SELECT feature_view, entity_id, max(event_ts) AS newest
    FROM ${offers} WHERE event_ts <= TIMESTAMP '2025-06-30 12:00:00'
    GROUP BY ALL) USING (feature_view, entity_id))
SELECT feature_view, count(event_ts) AS stored_keys,
  count(*) FILTER (event_ts BETWEEN now - INTERVAL 1 HOUR AND now) AS fresh_keys,
  count(*) FILTER (event_ts < now - INTERVAL 1 HOUR) AS expired_keys,
  count(*) FILTER (event_ts > now) AS future_keys,
  count(*) FILTER (newest > event_ts) AS behind_keys,
  count(newest) FILTER (event_ts IS NULL) AS absent_keys
FROM (VALUES ('member_features'), ('provider_features')) views(feature_view)
LEFT JOIN keys USING (feature_view)
GROUP BY feature_view
