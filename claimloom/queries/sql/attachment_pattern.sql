SELECT claim_id, member_id, event_ts,
  avg(if(attachments_count = 0, 1, 0)) OVER m AS no_attachment_share,
  avg(attachments_count) OVER m AS attachments_avg
FROM ${claims}
WHERE member_id IS NOT NULL
WINDOW m AS (PARTITION BY member_id ${last_30_minutes})
