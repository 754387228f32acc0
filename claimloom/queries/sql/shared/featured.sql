-- The model inputs of every row of the relation "claims".
featured AS (
  SELECT *,
    CASE WHEN claim_amount > -1 THEN ln(1 + claim_amount) END AS log_claim_amount,
    if(channel = 'api', 1, 0) AS is_api,
    if(attachments_count = 0, 1, 0) AS no_attachments,
    count(member_id) OVER m AS member_claim_count_30m,
    if(member_id IS NULL, 0, coalesce(sum(claim_amount) OVER m, 0)) AS member_claim_amount_sum_30m,
    if(member_id IS NULL, 0, coalesce(avg(claim_amount) OVER m, 0)) AS member_claim_amount_avg_30m,
    count(provider_id) OVER p AS provider_claim_count_30m,
    if(provider_id IS NULL, 0, coalesce(avg(claim_amount) OVER p, 0))
      AS provider_claim_amount_avg_30m
  FROM claims
  WHERE event_ts IS NOT NULL
  WINDOW m AS (PARTITION BY member_id ${last_30_minutes}),
    p AS (PARTITION BY provider_id ${last_30_minutes}))
