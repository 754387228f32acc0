SELECT ingest_ts::DATE AS ingest_day, count(*) AS row_count,
  count(*) - count(claim_id) AS missing_claim_id,
  count(*) - count(member_id) AS missing_member_id,
  count(*) - count(policy_id) AS missing_policy_id,
  count(*) - count(provider_id) AS missing_provider_id,
  count(*) - count(claim_amount) AS missing_claim_amount,
  count(*) - count(event_ts) AS unreadable_time,
  count(claim_id || member_id || policy_id || provider_id || claim_amount || event_ts)
    AS valid_rows,
  count(*) FILTER (blank) AS blank_rows,
  count(*) FILTER (NOT blank AND delivery > 1) AS repeated_rows
FROM (
  SELECT *,
    coalesce(claim_id, member_id, policy_id, provider_id, currency, diagnosis_code, procedure_code,
      channel, submit_ts) IS NULL
      AND coalesce(claim_amount, attachments_count, label_should_decline) IS NULL AS blank,
    row_number() OVER (
      PARTITION BY claim_id, member_id, policy_id, provider_id, claim_amount, currency,
        diagnosis_code, procedure_code, channel, attachments_count, submit_ts, label_should_decline
      ORDER BY ingest_ts) AS delivery
  FROM ${bronze})
GROUP BY ALL
