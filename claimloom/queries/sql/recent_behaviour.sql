SELECT claim_id, member_id, event_ts, claim_amount,
  avg(claim_amount::DECIMAL(38, 10)) OVER (
    PARTITION BY member_id ORDER BY event_ts, claim_id NULLS FIRST, claim_amount NULLS FIRST
    ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)::DOUBLE AS previous_avg,
  claim_amount / nullif(previous_avg, 0) AS amount_ratio
FROM ${claims}
WHERE member_id IS NOT NULL
