WITH logged AS (SELECT *, date_trunc('hour', ts) AS hour_start FROM ${log})
SELECT hour_start, count(ts) AS requests, count(ts) / 3600 AS requests_per_second,
  count(DISTINCT nullif(member_id, '')) AS members,
  count(DISTINCT nullif(provider_id, '')) AS providers
FROM (
  SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
  FROM logged)
LEFT JOIN logged USING (hour_start)
GROUP BY hour_start
