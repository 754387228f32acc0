SELECT claim_id, member_id, event_ts,
  (epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER in_sequence) / 1e6 AS seconds_since_previous,
  2e0 * count(*) OVER (PARTITION BY member_id ${last_30_minutes}) AS claims_per_hour
FROM ${claims}
WHERE member_id IS NOT NULL
WINDOW in_sequence AS (PARTITION BY member_id ORDER BY event_ts, claim_id NULLS FIRST)
