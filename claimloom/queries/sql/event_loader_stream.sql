WITH accepted AS (FROM ${decoded_events} WHERE reason IS NULL)
SELECT message_id, 'decision' AS kind, ts, claim_id, member_id, provider_id, policy_id, decision,
  number AS risk_score, model_version, features_version
FROM accepted WHERE topic = 'claims_decisions'
UNION ALL BY NAME
SELECT message_id, 'outcome' AS kind, ts, claim_id, outcome, number AS payout_amount
FROM accepted WHERE topic = 'claims_outcomes'
