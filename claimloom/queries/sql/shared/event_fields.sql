-- The fields of a JSON "body". The number is null if it is present but unreadable.
coalesce(body ->> 'claim_id', '') AS claim_id,
coalesce(body ->> 'member_id', '') AS member_id,
coalesce(body ->> 'provider_id', '') AS provider_id,
coalesce(body ->> 'policy_id', '') AS policy_id,
coalesce(body ->> 'decision', '') AS decision,
coalesce(body ->> 'model_version', '') AS model_version,
coalesce(body ->> 'features_version', '') AS features_version,
coalesce(body ->> 'outcome', '') AS outcome,
coalesce(body ->> if(topic = 'claims_decisions', 'risk_score', 'payout_amount'), '') AS number_text,
CASE WHEN number_text = '' THEN 0
  WHEN regexp_full_match(number_text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
  THEN number_text::DOUBLE END AS number,
date_trunc('millisecond', msg_ts AT TIME ZONE 'UTC') AS ts
