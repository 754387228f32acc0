WITH claims AS ${claims},
${windowed}
SELECT claim_id, member_id, provider_id, event_ts, window_start, window_end,
  count(member_id) OVER m AS member_claim_count_30m,
  if(member_id IS NULL, 0, coalesce(sum(claim_amount) OVER m, 0)) AS member_claim_amount_sum_30m,
  if(member_id IS NULL, 0, coalesce(avg(claim_amount) OVER m, 0)) AS member_claim_amount_avg_30m,
  count(provider_id) OVER p AS provider_claim_count_30m,
  if(provider_id IS NULL, 0, coalesce(avg(claim_amount) OVER p, 0)) AS provider_claim_amount_avg_30m
FROM windowed
WINDOW m AS (PARTITION BY member_id, window_start), p AS (PARTITION BY provider_id, window_start)
