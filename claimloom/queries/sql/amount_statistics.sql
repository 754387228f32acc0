SELECT claim_id, member_id, event_ts, min(claim_amount) OVER m AS amount_min,
  max(claim_amount) OVER m AS amount_max,
  if(amount_min = amount_max, 0, 1) * stddev_samp(claim_amount) OVER m AS amount_stddev
FROM ${claims}
WHERE member_id IS NOT NULL
WINDOW m AS (PARTITION BY member_id ${last_30_minutes})
