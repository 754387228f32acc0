WITH history AS (
  FROM ${offers}
  QUALIFY row_number() OVER (
    PARTITION BY feature_view, entity_id, event_ts ${newest_offer_first}) = 1),
found AS (
  SELECT request_id, h.*
  FROM (
    SELECT request_id, received_ts,
      unnest(['member_features', 'provider_features']) AS feature_view,
      unnest([member_id, provider_id]) AS entity_id
    FROM ${requests}) r
  ASOF JOIN history h
    ON h.feature_view = r.feature_view AND h.entity_id = r.entity_id AND event_ts <= received_ts
  WHERE event_ts >= received_ts - INTERVAL 1 HOUR)
SELECT r.request_id, m.event_ts AS member_event_ts, p.event_ts AS provider_event_ts,
  m.n AS member_claim_count_30m, m.total AS member_claim_amount_sum_30m,
  m.mean AS member_claim_amount_avg_30m, p.n AS provider_claim_count_30m,
  p.mean AS provider_claim_amount_avg_30m
FROM score_requests r
LEFT JOIN found m ON m.request_id = r.request_id AND m.feature_view = 'member_features'
LEFT JOIN found p ON p.request_id = r.request_id AND p.feature_view = 'provider_features'
