list_transform(
  [log_claim_amount, is_api, no_attachments, member_claim_count_30m, member_claim_amount_sum_30m,
   member_claim_amount_avg_30m, provider_claim_count_30m, provider_claim_amount_avg_30m]::DOUBLE[],
  lambda v: coalesce(v, 0))
