SELECT model_uri, version_no, count(*) AS predictions,
  avg(if(decision = 'DECLINE', 1, 0)) AS decline_rate,
  avg(risk_score) FILTER (risk_score BETWEEN 0 AND 1) AS score_avg,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM (
  SELECT *, coalesce(
    (SELECT arg_max(version_no, (promoted_ts, version_no)) FROM model_versions
     WHERE model_uri = 'models:/' || model_name || '/Production'
       AND promoted_ts AT TIME ZONE 'UTC' <= ts),
    (SELECT max(version_no) FROM model_versions
     WHERE model_uri = 'models:/' || model_name || '/' || version_no)) AS version_no
  FROM ${log})
GROUP BY ALL
