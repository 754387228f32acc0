SELECT model_version, decision, outcome, count(*) AS claims,
  coalesce(sum(payout_amount), 0) AS payout_sum,
  count(*) / sum(count(*)) OVER (PARTITION BY model_version, decision) AS share
FROM ${pairs}
GROUP BY model_version, decision, outcome
