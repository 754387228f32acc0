(SELECT 'policy_features', policy_id, event_ts, claim_id, count(*) OVER p,
   coalesce(sum(claim_amount) OVER p, 0), NULL
 FROM ${gold}
 WHERE policy_id IS NOT NULL
 WINDOW p AS (PARTITION BY policy_id ${last_30_minutes}))
