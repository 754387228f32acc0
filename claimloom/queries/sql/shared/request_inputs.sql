inputs AS (
  SELECT r.*,
    [ln(1 + claim_amount), if(coalesce(channel, 'api') = 'api', 1, 0),
     if(coalesce(attachments_count, 0) = 0, 1, 0), coalesce(m.claim_count_30m, 0),
     coalesce(m.claim_amount_sum_30m, 0), coalesce(m.claim_amount_avg_30m, 0),
     coalesce(p.claim_count_30m, 0), coalesce(p.claim_amount_avg_30m, 0)]::DOUBLE[] AS x
  FROM ${requests} r
  ${stored_features}
  WHERE claim_id || member_id || provider_id || policy_id IS NOT NULL AND claim_amount > -1)
