WITH known AS (
  SELECT request_id, claim_id, arg_max(outcome, (ts, outcome)) AS outcome
  FROM (SELECT request_id, received_ts, provider_id FROM score_requests)
  JOIN (
    SELECT DISTINCT claim_id, provider_id FROM decision_events
    WHERE claim_id <> '' AND provider_id <> '') USING (provider_id)
  JOIN outcome_events USING (claim_id)
  WHERE ts < received_ts
  GROUP BY request_id, claim_id)
SELECT request_id, count(outcome) AS settled_claims,
  count(*) FILTER (outcome <> 'PAID') AS adverse_claims,
  (adverse_claims + 1) / (settled_claims + 20) AS provider_risk
FROM score_requests LEFT JOIN known USING (request_id)
GROUP BY request_id
