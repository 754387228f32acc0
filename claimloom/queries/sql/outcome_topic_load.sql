SELECT ts, claim_id, outcome, payout_amount FROM ${outcomes}
UNION ALL
SELECT ts, claim_id, outcome, number FROM ${event_lines} WHERE topic = 'claims_outcomes'
