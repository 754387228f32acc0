SELECT claim_id, ingest_ts,
  if(claim_amount > 3000, 1, 0) + if(procedure_code = 'P900', 1, 0)
    + if(channel = 'api' AND attachments_count = 0, 1, 0) AS rule_hits,
  if(rule_hits >= 2, 1, 0) AS rule_label, label_should_decline
FROM ${bronze}
