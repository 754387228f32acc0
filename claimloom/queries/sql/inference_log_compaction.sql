SELECT ts::DATE AS log_day, count(*) AS predictions, count(DISTINCT nullif(claim_id, '')) AS claims,
  min(ts) AS first_ts, max(ts) AS last_ts, (sum(count(*)) OVER ())::BIGINT AS total_predictions
FROM ${log}
GROUP BY log_day
