SELECT snapshot_ts, ${served_offer}
FROM (
  SELECT *, date_trunc('hour', event_ts) + unnest(range(3)) * INTERVAL 1 HOUR AS snapshot_ts
  FROM ${offers})
WHERE event_ts BETWEEN snapshot_ts - INTERVAL 120 MINUTE AND snapshot_ts
QUALIFY row_number() OVER (
  PARTITION BY snapshot_ts, feature_view, entity_id ${newest_offer_first}) = 1
