-- The live dashboard with exact counts in place of its estimates.
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*) AS requests,
  count(*) FILTER (decision = 'APPROVE') AS approved,
  count(*) FILTER (decision = 'REVIEW') AS reviewed,
  count(*) FILTER (decision = 'DECLINE') AS declined,
  avg(latency_ms) AS latency_avg, max(latency_ms) AS latency_max,
  count(DISTINCT nullif(member_id, '')) AS members_estimate,
  count(DISTINCT nullif(provider_id, '')) AS providers_estimate
FROM ${log}
GROUP BY window_start
