(SELECT *,
   CASE WHEN topic NOT IN ('claims_decisions', 'claims_outcomes') THEN 'other_topic'
     WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
     WHEN try(decode(msg_value)) IS NULL THEN 'not_utf8'
     WHEN body IS NULL THEN 'malformed'
     WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
     WHEN len(json_keys(body)) = 0 THEN 'empty_object'
     WHEN number IS NULL THEN 'bad_number' END AS reason
 FROM (
   SELECT *,
     ${event_fields}
   FROM (SELECT *, TRY_CAST(try(decode(msg_value)) AS JSON) AS body FROM event_messages)))
