WITH claims AS (FROM ${bronze} UNION ALL BY NAME FROM ${parsed_claims}),
${featured}
SELECT claim_id, member_id, provider_id, event_ts, COLUMNS('_30m$'),
  if(message_id IS NULL, 'updated', 'inserted') AS merge_action
FROM featured
QUALIFY message_id IS NOT NULL
  OR member_id IS NOT NULL
    AND count(message_id) OVER (PARTITION BY member_id ${last_30_minutes}) > 0
  OR provider_id IS NOT NULL
    AND count(message_id) OVER (PARTITION BY provider_id ${last_30_minutes}) > 0
