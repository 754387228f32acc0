SELECT *, rank() OVER (ORDER BY fraud_rate DESC) AS fraud_rank
FROM (
  SELECT provider_id, count(*) AS claims, count(*) FILTER (decision = 'DECLINE') AS declined,
    count(outcome) AS settled, count(*) FILTER (outcome = 'FRAUD_CONFIRMED') AS frauds,
    coalesce(sum(payout_amount), 0) AS payout_sum, (frauds + 1) / (settled + 20) AS fraud_rate
  FROM ${pairs}
  WHERE provider_id <> ''
  GROUP BY provider_id)
