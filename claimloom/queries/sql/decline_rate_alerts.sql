SELECT *,
  (decline_rate - baseline_rate)
    / nullif(sqrt(baseline_rate * (1 - baseline_rate) / predictions), 0) AS z_score,
  coalesce(z_score > 3.09, false) AS alert
FROM (
  SELECT model_uri, hour_start, predictions, declined / predictions AS decline_rate,
    sum(declined) OVER day_before / sum(predictions) OVER day_before AS baseline_rate
  FROM (
    SELECT model_uri, date_trunc('hour', ts) AS hour_start, count(*) AS predictions,
      count(*) FILTER (decision = 'DECLINE') AS declined
    FROM ${log} GROUP BY ALL)
  WINDOW day_before AS (PARTITION BY model_uri ORDER BY hour_start
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING))
