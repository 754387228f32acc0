(SELECT claim_id, d.ts AS decision_ts, decision, risk_score, model_version, provider_id,
   o.ts AS outcome_ts, outcome, payout_amount, outcome <> 'PAID' AS positive
 FROM (
   SELECT * FROM ${decisions} WHERE claim_id <> ''
   QUALIFY row_number() OVER (PARTITION BY claim_id
     ORDER BY ts DESC, decision DESC, risk_score DESC, model_version DESC, provider_id DESC) = 1) d
 LEFT JOIN (
   SELECT * FROM ${outcomes}
   QUALIFY row_number() OVER (PARTITION BY claim_id
     ORDER BY ts DESC, outcome DESC, payout_amount DESC) = 1) o USING (claim_id))
