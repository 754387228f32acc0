SELECT request_id, claim_id, coalesce(channel, 'api') AS channel,
  coalesce(attachments_count, 0) AS attachments_count,
  CASE WHEN claim_id IS NULL THEN 'missing_claim_id'
    WHEN member_id IS NULL THEN 'missing_member_id'
    WHEN provider_id IS NULL THEN 'missing_provider_id'
    WHEN policy_id IS NULL THEN 'missing_policy_id'
    WHEN claim_amount IS NULL THEN 'missing_claim_amount'
    WHEN claim_amount <= -1 THEN 'bad_amount' END AS reject_reason
FROM score_requests
