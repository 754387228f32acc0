SELECT
  date_trunc('millisecond', coalesce(
    ${event_ts},
    CASE WHEN regexp_full_match(submit_ts, '\d{10}')
      THEN make_timestamp(submit_ts::BIGINT * 1000000) END,
    ts)) AS ts,
  claim_id, member_id, provider_id, policy_id, decision, number AS risk_score, model_version,
  features_version
FROM (SELECT *, body ->> 'ts' AS submit_ts FROM ${event_lines})
WHERE topic = 'claims_decisions'
