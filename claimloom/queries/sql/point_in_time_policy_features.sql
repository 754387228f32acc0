WITH history AS (
  SELECT policy_id, event_ts, count(*) OVER p AS n, coalesce(sum(claim_amount) OVER p, 0) AS total
  FROM ${gold}
  WHERE event_ts IS NOT NULL
  WINDOW p AS (PARTITION BY policy_id ${last_30_minutes})),
found AS (
  SELECT request_id, event_ts, n, total
  FROM ${requests} r
  ASOF JOIN history h ON h.policy_id = r.policy_id AND event_ts <= received_ts
  WHERE event_ts >= received_ts - INTERVAL 1 HOUR)
SELECT request_id, event_ts AS policy_event_ts, n AS policy_claim_count_30m,
  total AS policy_claim_amount_sum_30m
FROM score_requests LEFT JOIN found USING (request_id)
