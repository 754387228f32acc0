ORDER BY event_ts DESC, claim_id DESC NULLS LAST, n DESC, total DESC, mean DESC
