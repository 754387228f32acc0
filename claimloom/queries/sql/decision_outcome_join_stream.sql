WITH d AS (FROM ${decisions} WHERE claim_id <> '' AND epoch_us(ts) > 0),
o AS (FROM ${outcomes} WHERE claim_id <> '' AND epoch_us(ts) > 0)
SELECT d.claim_id, d.ts AS decision_ts, decision, risk_score, o.ts AS outcome_ts, outcome,
  payout_amount
FROM d LEFT JOIN o ON o.claim_id = d.claim_id AND o.ts BETWEEN d.ts AND d.ts + INTERVAL 1 HOUR
WHERE o.ts IS NOT NULL
  OR d.ts + INTERVAL 65 MINUTE < (SELECT max(ts) FROM d)
    AND d.ts + INTERVAL 65 MINUTE < (SELECT max(ts) FROM o)
