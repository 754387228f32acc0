SELECT message_id, topic, reason, coalesce(octet_length(msg_value), 0) AS payload_bytes
FROM ${decoded_events}
WHERE reason IS NOT NULL
