WITH accepted AS (FROM ${decoded_events} WHERE reason IS NULL),
decided AS (
  FROM (
    SELECT claim_id, ts, decision, risk_score FROM ${decisions}
    UNION ALL
    SELECT claim_id, ts, decision, number FROM accepted WHERE topic = 'claims_decisions')
  QUALIFY row_number() OVER (
    PARTITION BY claim_id ORDER BY ts DESC, decision DESC, risk_score DESC) = 1),
settled AS (
  FROM (
    SELECT claim_id, ts, outcome, payout_amount FROM ${outcomes}
    UNION ALL
    SELECT claim_id, ts, outcome, number FROM accepted WHERE topic = 'claims_outcomes')
  QUALIFY row_number() OVER (
    PARTITION BY claim_id ORDER BY ts DESC, outcome DESC, payout_amount DESC) = 1)
SELECT claim_id, d.ts AS decision_ts, decision, risk_score, s.ts AS outcome_ts, outcome,
  payout_amount,
  CASE WHEN s.ts IS NULL THEN 'pending' WHEN d.ts IS NULL THEN 'orphan' ELSE 'settled' END
    AS claim_status
FROM decided d FULL JOIN settled s USING (claim_id)
WHERE claim_id <> ''
