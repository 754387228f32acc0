SELECT request_id,
  CASE WHEN m.event_ts IS NULL THEN 'missing'
    WHEN m.event_ts < received_ts - INTERVAL 1 HOUR THEN 'expired' ELSE 'present'
  END AS member_status,
  CASE WHEN p.event_ts IS NULL THEN 'missing'
    WHEN p.event_ts < received_ts - INTERVAL 1 HOUR THEN 'expired' ELSE 'present'
  END AS provider_status,
  if(member_status = 'present', m.claim_count_30m, NULL) AS member_claim_count_30m,
  if(member_status = 'present', m.claim_amount_sum_30m, NULL) AS member_claim_amount_sum_30m,
  if(member_status = 'present', m.claim_amount_avg_30m, NULL) AS member_claim_amount_avg_30m,
  if(provider_status = 'present', p.claim_count_30m, NULL) AS provider_claim_count_30m,
  if(provider_status = 'present', p.claim_amount_avg_30m, NULL) AS provider_claim_amount_avg_30m
FROM ${requests}
${stored_features}
