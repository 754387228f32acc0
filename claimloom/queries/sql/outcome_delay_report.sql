SELECT decision_day, decision, count(*) AS claims, count(*) - count(delay) AS pending,
  count(*) FILTER (delay <= 60) AS within_minute, count(*) FILTER (delay <= 3600) AS within_hour,
  count(*) FILTER (delay <= 86400) AS within_day, median(delay) AS delay_median
FROM (
  SELECT ts::DATE AS decision_day, decision, (epoch_us(settled) - epoch_us(ts)) / 1e6 AS delay
  FROM (
    FROM ${decisions} WHERE claim_id <> '' AND epoch_us(ts) <> 0
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ts, decision DESC) = 1)
  LEFT JOIN (
    SELECT claim_id, min(ts) AS settled FROM ${outcomes} WHERE epoch_us(ts) <> 0 GROUP BY claim_id)
  USING (claim_id))
GROUP BY ALL
