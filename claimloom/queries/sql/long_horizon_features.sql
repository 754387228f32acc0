SELECT claim_id, member_id, provider_id, event_ts,
  count(member_id) OVER m30 AS member_claim_count_30d,
  coalesce(sum(of_member) OVER m30, 0) AS member_claim_amount_sum_30d,
  coalesce(avg(of_member) OVER m30, 0) AS member_claim_amount_avg_30d,
  count(provider_id) OVER p30 AS provider_claim_count_30d,
  coalesce(avg(of_provider) OVER p30, 0) AS provider_claim_amount_avg_30d,
  count(member_id) OVER m90 AS member_claim_count_90d,
  coalesce(sum(of_member) OVER m90, 0) AS member_claim_amount_sum_90d,
  coalesce(avg(of_member) OVER m90, 0) AS member_claim_amount_avg_90d,
  count(provider_id) OVER p90 AS provider_claim_count_90d,
  coalesce(avg(of_provider) OVER p90, 0) AS provider_claim_amount_avg_90d
FROM (
  SELECT *, epoch_us(event_ts) AS us, if(member_id IS NULL, NULL, claim_amount) AS of_member,
    if(provider_id IS NULL, NULL, claim_amount) AS of_provider
  FROM ${claims})
WINDOW m30 AS (PARTITION BY member_id ORDER BY us RANGE 30 * 86400000000 - 1 PRECEDING),
  p30 AS (PARTITION BY provider_id ORDER BY us RANGE 30 * 86400000000 - 1 PRECEDING),
  m90 AS (PARTITION BY member_id ORDER BY us RANGE 90 * 86400000000 - 1 PRECEDING),
  p90 AS (PARTITION BY provider_id ORDER BY us RANGE 90 * 86400000000 - 1 PRECEDING)
