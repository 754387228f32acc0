SELECT claim_id, member_id, policy_id, provider_id, claim_amount, currency, diagnosis_code,
  procedure_code, channel, attachments_count, submit_ts, label_should_decline, ingest_ts
FROM ${parsed_claims}
