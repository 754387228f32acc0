SELECT coalesce(min(ts) FILTER (epoch_us(ts) <> 0), TIMESTAMP '1970-01-01') AS ts,
  claim_id, member_id, provider_id, policy_id, decision, risk_score, model_version,
  features_version, count(*) AS copies
FROM ${decisions}
GROUP BY ALL
