SELECT claim_id, member_id, provider_id, policy_id, claim_amount, attachments_count, event_ts,
  ingest_ts,
  CASE WHEN in_bronze THEN 'kept'
    WHEN bool_or(in_bronze) OVER (PARTITION BY claim_id) THEN 'updated'
    ELSE 'inserted' END AS merge_action
FROM (
  SELECT *, true AS in_bronze FROM ${bronze}
  UNION ALL BY NAME
  SELECT *, false AS in_bronze FROM ${parsed_claims})
WHERE claim_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY claim_id
  ORDER BY event_ts DESC, ingest_ts DESC, claim_amount DESC, attachments_count DESC,
    member_id DESC, provider_id DESC, policy_id DESC, in_bronze DESC) = 1
