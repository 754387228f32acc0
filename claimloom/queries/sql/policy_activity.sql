SELECT claim_id, policy_id, event_ts, count(*) OVER p AS policy_claim_count_30m,
  coalesce(sum(claim_amount) OVER p, 0) AS policy_claim_amount_sum_30m
FROM ${claims}
WHERE policy_id IS NOT NULL
WINDOW p AS (PARTITION BY policy_id ${last_30_minutes})
