SELECT date_trunc('hour', ts) AS hour_start, count(*) AS predictions,
  count(*) FILTER (decision = 'APPROVE') AS approved,
  count(*) FILTER (decision = 'REVIEW') AS reviewed,
  count(*) FILTER (decision = 'DECLINE') AS declined,
  approved / predictions AS approve_rate, reviewed / predictions AS review_rate,
  declined / predictions AS decline_rate
FROM ${log}
GROUP BY hour_start
