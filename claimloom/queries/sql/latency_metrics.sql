SELECT date_trunc('hour', ts) AS hour_start, count(*) AS predictions,
  avg(latency_ms) AS latency_avg,
  quantile_cont(latency_ms, 0.5) AS latency_p50, quantile_cont(latency_ms, 0.95) AS latency_p95,
  quantile_cont(latency_ms, 0.99) AS latency_p99, max(latency_ms) AS latency_max
FROM ${log}
GROUP BY hour_start
