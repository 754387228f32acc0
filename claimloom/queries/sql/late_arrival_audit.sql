SELECT ingest_ts::DATE AS ingest_day, allowance_minutes, count(*) AS row_count,
  count(*) FILTER (lag_minutes > allowance_minutes) AS late_rows,
  coalesce(sum(claim_amount) FILTER (lag_minutes > allowance_minutes), 0) AS late_amount,
  late_rows / row_count AS late_share
FROM (
  SELECT *, unnest([1, 5, 15, 60, 1440]) AS allowance_minutes,
    (max(epoch_us(event_ts)) OVER earlier - epoch_us(event_ts)) / 60e6 AS lag_minutes
  FROM ${bronze}
  WHERE event_ts <= ingest_ts
  WINDOW earlier AS (
    ORDER BY epoch_us(ingest_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
GROUP BY 1, 2
