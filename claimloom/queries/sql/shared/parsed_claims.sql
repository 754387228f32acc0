(SELECT *, ${event_ts} AS event_ts
 FROM (
   SELECT message_id, msg_ts AT TIME ZONE 'UTC' AS ingest_ts,
     body ->> 'claim_id' AS claim_id,
     body ->> 'member_id' AS member_id,
     body ->> 'policy_id' AS policy_id,
     body ->> 'provider_id' AS provider_id,
     CASE WHEN json_type(body, 'claim_amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN (body ->> 'claim_amount')::DOUBLE END AS claim_amount,
     body ->> 'currency' AS currency,
     body ->> 'diagnosis_code' AS diagnosis_code,
     body ->> 'procedure_code' AS procedure_code,
     body ->> 'channel' AS channel,
     CASE WHEN json_type(body, 'attachments_count') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(body ->> 'attachments_count' AS INT) END AS attachments_count,
     body ->> 'submit_ts' AS submit_ts,
     CASE WHEN json_type(body, 'label_should_decline') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(body ->> 'label_should_decline' AS INT) END AS label_should_decline
   FROM (
     SELECT *, TRY_CAST(try(decode(msg_value)) AS JSON) AS body
     FROM claim_messages WHERE topic = 'claims_raw')))
