SELECT message_id, topic, arrived AS msg_ts
FROM (SELECT *, msg_ts AT TIME ZONE 'UTC' AS arrived FROM event_messages)
WHERE topic IN ('claims_decisions', 'claims_outcomes') AND octet_length(msg_value) > 0
WINDOW copies AS (PARTITION BY topic, msg_value ORDER BY arrived, message_id)
QUALIFY coalesce(lag(arrived) OVER copies < arrived - INTERVAL 5 MINUTE, true)
