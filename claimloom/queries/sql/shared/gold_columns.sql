claim_id, member_id, provider_id, policy_id, event_ts, claim_amount, log_claim_amount, is_api,
  no_attachments, COLUMNS('_30m$'), label_should_decline AS label
