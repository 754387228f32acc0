WITH offers AS (
  FROM (FROM ${offers} UNION ALL FROM ${policy_offers})
  WHERE event_ts BETWEEN TIMESTAMP '2025-06-30 10:00:00' AND TIMESTAMP '2025-06-30 12:00:00'),
refreshed AS (
${store_after_offers})
SELECT request_id,
  CASE WHEN m.event_ts IS NULL THEN 'missing'
    WHEN m.event_ts < received_ts - INTERVAL 1 HOUR THEN 'expired' ELSE 'present'
  END AS member_status,
  CASE WHEN p.event_ts IS NULL THEN 'missing'
    WHEN p.event_ts < received_ts - INTERVAL 1 HOUR THEN 'expired' ELSE 'present'
  END AS provider_status,
  CASE WHEN y.event_ts IS NULL THEN 'missing'
    WHEN y.event_ts < received_ts - INTERVAL 1 HOUR THEN 'expired' ELSE 'present'
  END AS policy_status,
  if(member_status = 'present', m.claim_count_30m, NULL) AS member_claim_count_30m,
  if(provider_status = 'present', p.claim_count_30m, NULL) AS provider_claim_count_30m,
  if(policy_status = 'present', y.claim_count_30m, NULL) AS policy_claim_count_30m,
  if(policy_status = 'present', y.claim_amount_sum_30m, NULL) AS policy_claim_amount_sum_30m,
  coalesce(member_claim_count_30m, provider_claim_count_30m, policy_claim_count_30m,
    policy_claim_amount_sum_30m) IS NOT NULL AS any_feature
FROM ${requests}
LEFT JOIN refreshed m ON m.feature_view = 'member_features' AND m.entity_id = member_id
LEFT JOIN refreshed p ON p.feature_view = 'provider_features' AND p.entity_id = provider_id
LEFT JOIN refreshed y ON y.feature_view = 'policy_features' AND y.entity_id = policy_id
